"""Small input tables full of edge cases: nulls, NaN, ties, duplicates, extreme values and unusual strings.

All data is synthetic, including the deliberately corrupted text. The tables satisfy only the
guarantees that the README lists for them.
"""

import random
from datetime import datetime, timedelta, timezone

from shelfmill import schemas
from tests.support import VALID_LISTING

NAN, INF = float("nan"), float("inf")
COMPANIES = ["Obrix", "Obrin", "KS", "KQ", "Ulmaré", "obrix", "Fenn Roth"]
_LONG_NAME = "Plume " + "very long edition " * 70

_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    "null",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\ttab ",
    "😀é",
]
_EDGE_CASE_VALUES = {
    "company": [
        *COMPANIES,
        *_EDGE_CASE_STRINGS,
        "Obriz",
        "K",
        "KR",
        "Ulmare",
        "Ulmaré",
        " OBRIX ",
        "Obrix Ltd",
        "x" * 51,
        "z" * 50,
        "z" * 51,
        "Roth Fenn",
        "ULMARÉ",
    ],
    "product": [
        *_EDGE_CASE_STRINGS,
        "a",
        "ab",
        "abc",
        "Plume 15",
        "Plume 1",
        "Plumé 14",
        "Plume 145",
        "lume 1",
        "😀",
        "￿",
        "nul\x00, byte",
        "#1",
        _LONG_NAME,
        _LONG_NAME + "x",
        "x" + _LONG_NAME[:-1],
        _LONG_NAME[3:],
    ],
    "type_name": [None, "", "Gamer", "gamer", "Gamer"],
    "inches": [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        -3.0,
        17.0,
        17.01,
        20.0,
        20.01,
        13.335,
        15.600000381469727,
        88.0,
    ],
    "screen_resolution": [
        *_EDGE_CASE_STRINGS,
        "1440x900",
        "Full HD 1920x1080 ",
        "  Full  HD  1920x1080",
        "Full HD 1x1",
    ],
    "cpu": [
        *_EDGE_CASE_STRINGS,
        "Zelqor",
        " Marvok Tern 2 ghz",
        "Ny-Tal Lark 1,9GHz",
        "Élvor X 2.GHZ up to 4.6GHz",
        "3GHz",
        "Marvok\tTern\x0b2.4GHz\n",
        "Zelqor Atom",
    ],
    "ram": [
        None,
        "",
        "8",
        " 16 GB ",
        "008GB",
        "8gb",
        "6GB",
        "128GB",
        "132GB",
        "-8GB",
        "+8GB",
        "8.0GB",
        "GB4GB",
        "8GB\n",
        "9" * 20 + "GB",
        "0" * 20 + "8GB",
        "٨GB",
        "1234567890GB",
        "GGBB8",
    ],
    "memory": [
        None,
        "",
        "1TB Disk",
        " 1.9TB NVMe +  8 GB Flash card+",
        "1TB",
        "+",
        "1e3GB Disk",
        "1TB Disk\n",
    ],
    "gpu": [
        *_EDGE_CASE_STRINGS,
        "Marvok",
        "Marvok  Two",
        "(Marvok) X",
        "Mar_vok9-X",
        "marvok Cindra R 500",
    ],
    "opsys": [None, "", "Kelvix"],
    "weight": [
        None,
        "",
        "2kg",
        "2.20kg",
        "02.50 kg",
        "8kg",
        "8.01kg",
        "1.005kg",
        "1.375kg",
        "0.0001kg",
        "1,4kg",
        "4.4lb",
        ".5kg",
        "5.kg",
        "1e0kg",
        "NaNkg",
        "2KG",
        "00kg",
        "1234567kg",
        "999999.995kg",
        "1.10000000000000000001kg",
    ],
    "price_euros": [
        None,
        NAN,
        INF,
        -INF,
        -1.0,
        0.0,
        0.004,
        49.99,
        50.0,
        799.5,
        799.999,
        800.0,
        1000.005,
        5000.0,
        5000.01,
        150000.0,
        150000.01,
        999999.0,
        1e30,
    ],
}
_BOUNDARY_TIMESTAMPS = [
    datetime(*parts, tzinfo=timezone.utc)
    for parts in [
        (2023, 12, 31, 23, 59, 59, 999999),
        (2024, 1, 1),
        (2024, 3, 31, 23, 30),
        (2024, 10, 1, 0, 30),
    ]
]


def tables(seed):
    rng = random.Random(seed)
    stored_laptops = [
        _generate_laptop(rng, laptop_id) for laptop_id in range(0, 120, 2)
    ]
    return {
        "laptop_feed": _feed(rng),
        "csv_lines": _generate_csv_lines(rng),
        "inventory": _generate_inventory(rng),
        "lookup_requests": _generate_requests(rng),
        "budgets": [
            {
                "budget_id": n,
                "min_price": _generate_amount(rng),
                "max_price": _generate_amount(rng),
            }
            for n in range(60)
        ],
        "valid_companies": [
            {"company": name, "list_pos": 10 * index}
            for index, name in enumerate(COMPANIES)
        ][::-1],
        "stored_laptops": stored_laptops,
        "stored_cpus": _make_dimension_rows(
            schemas.CPU, ("Zelqor", "Pulsar k5", "2.5GHz"), ("Marvok", "", "")
        ),
        "stored_gpus": _make_dimension_rows(
            schemas.GPU, ("Marvok", "Cindra R 500"), ("", "")
        ),
        "stored_screens": _make_dimension_rows(
            schemas.SCREEN, ("1920x1080", "Full HD"), ("1440x900", "Unknown")
        ),
        "laptop_changes": _generate_changes(rng, stored_laptops),
        "posts": _generate_posts(rng),
    }


def _generate_listing_attributes(rng, edge_case_rate):
    overrides = {
        name: rng.choice(values)
        for name, values in _EDGE_CASE_VALUES.items()
        if rng.random() < edge_case_rate
    }
    price = rng.choice([799.0, round(rng.lognormvariate(6.5, 1), 2)])
    return {**VALID_LISTING, "price_euros": price, **overrides}


def _generate_laptop_id(rng):
    return rng.choice([7, rng.randrange(150), rng.randrange(150)])


def _shuffled(rng, rows):
    return rng.sample(rows, len(rows))


def _feed(rng):
    edge_case_listings = [
        {**VALID_LISTING, name: value}
        for name, values in _EDGE_CASE_VALUES.items()
        for value in values
    ]
    rows = [
        {"laptop_id": 2**40 + n, **listing}
        for n, listing in enumerate(edge_case_listings)
    ]
    rows += [
        {
            "laptop_id": None if n % 25 == 0 else _generate_laptop_id(rng),
            **_generate_listing_attributes(rng, 0.15),
        }
        for n in range(300)
    ]
    rows = _shuffled(rng, rows + rng.sample(rows, 40))
    return _shuffled(
        rng,
        [
            {
                **row,
                "row_no": 7 * n * n - 90,
                "listed_at": rng.choice([None, *_BOUNDARY_TIMESTAMPS[:3]]),
            }
            for n, row in enumerate(rows)
        ],
    )


def _format_csv_field(rng, value):
    text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
    return (
        '"' + text.replace('"', '""') + '"'
        if set(text) & set('",') or rng.random() < 0.1
        else text
    )


def _generate_csv_lines(rng):
    header = ",".join(schemas.LISTING.names)
    valid_line = (
        "5,Obrix,Plume,Mini,11,1x1,Zelqor 1GHz,4GB,Disk,Marvok X,Kelvix,1kg,100"
    )
    edge_case_lines = [
        "",
        header,
        "," * 12,
        '"",' * 12 + '""',
        valid_line + ",",
        valid_line[2:],
        valid_line + '"',
        '"' + valid_line,
        "-" + valid_line,
        " " + valid_line,
        "9" * 18 + valid_line,
        "9" * 17 + valid_line,
        valid_line + ".",
        valid_line + "e3",
        valid_line + "\x85",
        *(
            valid_line.replace("Plume", field)
            for field in ('Plu"me', '"Plu"me', '"a""', ' "a"', '""""', "\\", '"\\"')
        ),
        *(
            valid_line.replace(",11,", field)
            for field in (',"11,6",', ",-1.5,", ",NaN,", ", 11,", ',"11.6",')
        ),
    ]
    files = {
        "a.csv": [header, *edge_case_lines],
        "b.csv": [header.replace("company", "")],
        "only_header.csv": [header],
        "bad_header.csv": ["just,three,fields", valid_line, valid_line],
    }
    for _ in range(150):
        values = [
            _generate_laptop_id(rng),
            *_generate_listing_attributes(rng, 0.1).values(),
        ]
        files["b.csv"].append(
            ",".join(_format_csv_field(rng, value) for value in values)
        )
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "raw_line": line.encode("latin-1", "replace"),
        }
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    return [{**line, "row_no": 3 * n} for n, line in enumerate(_shuffled(rng, lines))]


def _price(rng):
    return rng.choice(
        [
            799,
            799,
            rng.randrange(1000, 1050),
            rng.choice([-5, 0, 1, 400, 512, 1023, 1024, 2047, 10**12]),
        ]
    )


def _generate_amount(rng):
    boundary_value = rng.choice([None, None, -(2**63), 2**63 - 1, -10, 0])
    return rng.choice(
        [
            boundary_value,
            _price(rng),
            _price(rng) + rng.choice([-1, 1]),
            _price(rng) + _price(rng),
        ]
    )


def _generate_inventory(rng):
    rows = [
        {
            "row_no": 5 * n,
            "laptop_id": _generate_laptop_id(rng),
            **_generate_listing_attributes(rng, 0.08),
            "price": _price(rng),
        }
        for n in range(120)
    ]
    return _shuffled(rng, rows)


def _generate_requests(rng):
    kinds = ["id", "price", "promotion", "above", "range"] * 4 + [None, "ID", "ping"]
    rows = [
        {
            "request_id": n,
            "kind": rng.choice(kinds),
            "laptop_id": rng.choice(
                [None, _generate_laptop_id(rng), _generate_laptop_id(rng)]
            ),
            **{
                name: _generate_amount(rng)
                for name in ("amount", "min_price", "max_price")
            },
            "requested_at": rng.choice(_BOUNDARY_TIMESTAMPS),
        }
        for n in range(400)
    ]
    return _shuffled(rng, rows + rng.choices(rows, k=80))


def _make_dimension_rows(schema, duplicate_attrs, unique_attrs):
    return [
        dict(zip(schema.names, (key, *attrs)))
        for key, attrs in [
            (9, duplicate_attrs),
            (2, duplicate_attrs),
            (4, unique_attrs),
        ]
    ]


def _generate_laptop(rng, laptop_id):
    return {
        "laptop_id": laptop_id,
        **{key: rng.choice([2, 4, 9]) for key in ("cpu_id", "gpu_id", "screen_id")},
        "company": rng.choice(["Obrix"] * 6 + ["obrix", "", "Ulmaré"]),
        "product": rng.choice(["Plume 14", "Plume 16", "b", "😀😀", _LONG_NAME]),
        "type_name": rng.choice(["Everyday", "Gamer", ""]),
        "ram": "8GB",
        "memory": rng.choice(
            [
                "",
                "240GB NVMe + 1TB Disk",
                "3TB Disk + 1.9TB NVMe + 1TB Disk",
                "1TB Disk + ?",
            ]
        ),
        "inches": rng.choice([13.3, 15.6]),
        "opsys": "Kelvix",
        "weight_kg": rng.choice([0.0, 1.85]),
        "price": rng.choice([799.0, 799.0, 100.0, round(rng.uniform(100, 900), 2)]),
    }


def _generate_changes(rng, stored_laptops):
    edge_cases = [(name, None) for name in schemas.LAPTOP.names] + [
        ("cpu_id", 77),
        ("gpu_id", 77),
        ("screen_id", -1),
    ]
    edge_cases += [
        (name, value)
        for name in ("inches", "weight_kg", "price")
        for value in (NAN, INF, 1.850000023, 1.005)
    ]
    rows = [
        _generate_laptop(rng, _generate_laptop_id(rng)) for _ in range(90)
    ] + rng.sample(stored_laptops, 10)
    rows += [
        {
            **_generate_laptop(rng, _generate_laptop_id(rng)),
            **dict([edge_case, rng.choice(edge_cases)]),
        }
        for edge_case in edge_cases
    ]
    rows += [
        {**_generate_laptop(rng, _generate_laptop_id(rng)), name: value}
        for name, value in edge_cases
    ]
    rows += [
        {**_generate_laptop(rng, 500), "company": company, "price": 1e40}
        for company in ("Gone", "Went", "Left")
    ]
    rows = [
        {**row, "change_id": n, "changed_at": rng.choice(_BOUNDARY_TIMESTAMPS)}
        for n, row in enumerate(_shuffled(rng, rows))
    ]
    return _shuffled(rng, rows + rng.choices(rows, k=50))


def _generate_posts(rng):
    tag_groups = [
        ["a", "b", "c", "d", "e", "f"],
        ["c++", "C++", "é", "😀", "￿"],
        ["x", "y"],
        ["y", "z"],
    ]
    rows = []
    for post_id in range(160):
        for snapshot_age in range(rng.choice([1, 1, 2, 3])):
            tags = rng.choices([*rng.choice(tag_groups), None], k=rng.randrange(12))
            tags += [f"rare{post_id}"] * (post_id % 9 == 0)
            rows.append(
                {
                    "post_id": post_id,
                    "post_type": rng.choice(
                        ["question"] * 5 + ["answer"] * 3 + ["wiki"]
                    ),
                    "parent_id": rng.choice(
                        [None, 3, 999, rng.randrange(160), rng.randrange(160)]
                    ),
                    "owner_id": rng.choice([None, rng.randrange(20)]),
                    "tags": rng.choice([None] + [tags] * 9),
                    **{
                        name: rng.choice([None, -2, 0, 5])
                        for name in ("score", "view_count", "favorite_count")
                    },
                    "created_at": rng.choice(_BOUNDARY_TIMESTAMPS),
                    "fetched_at": _BOUNDARY_TIMESTAMPS[-1]
                    - timedelta(microseconds=snapshot_age),
                }
            )
    return _shuffled(rng, rows + rng.choices(rows, k=40))
