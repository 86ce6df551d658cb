"""Jobs on a few hand-written rows, with results worked out by hand for their ties, nulls and boundaries.

All listings, makers and posts are made up for the tests.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pytest

from shelfmill.plans import (
    changes,
    checks,
    cleaning,
    dimensions,
    ingest,
    inventory,
    prices,
    profiling,
    serving,
    spelling,
    topics,
    transform,
)
from tests.support import VALID_LISTING, assert_rows, listing, write_tables

NAN, INF = math.nan, math.inf


def make_timestamp(number, seconds=0):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(number, seconds)


def feed(*rows):
    return {"laptop_feed": [listing(n, **row) for n, row in enumerate(rows, start=1)]}


def make_valid_companies(*names):
    return {
        "valid_companies": [
            {"company": name, "list_pos": n} for n, name in enumerate(names)
        ]
    }


def laptop(laptop_id, price=100.0, **changed):
    usual = {"cpu_id": 1, "gpu_id": 1, "screen_id": 1, "weight_kg": 1.5}
    return VALID_LISTING | usual | {"laptop_id": laptop_id, "price": price} | changed


def star(*laptops):
    cpu = {"cpu_brand": "Zelqor", "cpu_model": "k5", "cpu_speed": "2GHz"}
    return {
        "stored_laptops": laptops,
        "stored_cpus": [
            cpu | {"cpu_id": 1},
            cpu | {"cpu_id": 2},
            cpu | {"cpu_id": 3, "cpu_speed": ""},
        ],
        "stored_gpus": [{"gpu_id": 1, "gpu_brand": "Marvok", "gpu_model": "R"}],
        "stored_screens": [
            {"screen_id": 1, "screen_size": "1x1", "screen_type": "Unknown"}
        ],
    }


def make_change(change_id, laptop_id, price=100.0, on=1, **changed):
    return laptop(laptop_id, price, **changed) | {
        "change_id": change_id,
        "changed_at": make_timestamp(on),
    }


def stock(*rows):
    return {
        "inventory": [
            VALID_LISTING | {"row_no": n} | row for n, row in enumerate(rows, start=1)
        ]
    }


def requests(kind, *rows):
    asked = [
        {"request_id": n, "kind": kind, "requested_at": make_timestamp(0)} | row
        for n, row in enumerate(rows, start=1)
    ]
    return {
        "lookup_requests": [
            *asked,
            asked[0],
            asked[0] | {"request_id": 99, "kind": kind.upper()},
        ]
    }


def post(post_id, tags=None, at=make_timestamp(0), parent=None, fetched=1):
    kind = (
        {"post_type": "answer", "parent_id": parent}
        if parent
        else {"post_type": "question", "tags": tags}
    )
    return {
        "post_id": post_id,
        "created_at": at,
        "fetched_at": make_timestamp(400 + fetched),
    } | kind


def make_tagged_posts(*tag_lists):
    return {"posts": [post(n, list(tags)) for n, tags in enumerate(tag_lists)]}


# In price order: 4 at 100, then 7 and 5 at 200, as 7 appears first, then 6 at 300.
SAMPLE_INVENTORY = stock(
    {"laptop_id": 7, "price": 900},
    {"laptop_id": 5, "price": 200},
    {"laptop_id": 4, "price": 100},
    {"laptop_id": 7, "price": 200, "opsys": None},
    {"laptop_id": 6, "price": 300, "company": None},
)

# For each job: its input tables, the columns that are compared and any filter on its rows, and the expected rows.
CASES = {
    checks.check_primary_key: (
        feed(
            *[{"laptop_id": 1, "inches": NAN, "ram": None}] * 2,
            {"laptop_id": 1},
            {"laptop_id": None},
            {},
        ),
        "*",
        [(1, "repeated", 3, 2, 1, 3), (None, "missing", 1, 1, 4, 4)],
    ),
    checks.check_not_null: (
        {
            "laptop_changes": [
                *[make_change(1, None, INF)] * 2,
                make_change(2, 5, inches=NAN, opsys=""),
                make_change(3, 5),
            ]
        },
        "*",
        [
            (1, "laptop_id", None, "missing"),
            (1, "price", None, "not_finite"),
            (2, "inches", 5, "not_finite"),
        ],
    ),
    checks.check_foreign_keys: (
        star()
        | {
            "laptop_changes": [
                *[make_change(4, 1, cpu_id=9)] * 2,
                make_change(3, None, cpu_id=9, gpu_id=None),
            ]
        },
        "*",
        [("cpu_id", 9, 2, 1, 3)],
    ),
    checks.check_originals_unchanged: (
        feed(
            *(
                {"laptop_id": 1, "ram": None, "price_euros": p}
                for p in (9.99, 10.0, 10.99, 11.0, NAN, None)
            )
        )
        | stock(
            *(
                {"laptop_id": n, "price": 10, "ram": ram}
                for n, ram in [(1, None), (1, "8GB"), (2, None)]
            )
        ),
        "*",
        [(1, 1, 6, 2, "same"), (2, 1, 6, 0, "altered"), (3, 2, 0, 0, "absent")],
    ),
    checks.audit_stored_star: (
        star(laptop(1), laptop(2, gpu_id=9)),
        "*",
        [("cpu_id", 3, 1, 2, 0), ("gpu_id", 1, 0, 0, 1), ("screen_id", 1, 0, 0, 0)],
    ),
    profiling.profile_laptop_feed: (
        feed(
            *(
                {"inches": x, "company": c}
                for x, c in zip(
                    [NAN, NAN, None, None, 1.0], ["", "NaN", "a", "A", None]
                )
            )
        ),
        "* WHERE column_name IN ('inches', 'company')",
        [("inches", 5, 4, 1, 2, True), ("company", 5, 1, 4, 0, False)],
    ),
    profiling.describe_feed_numbers: (
        feed(
            *(
                {"inches": x, "price_euros": p}
                for x, p in [(1.0, 7.0), (3.0, INF), (5.0, None), (NAN, -INF)]
            )
        ),
        "*",
        [("inches", 3, 3.0, 2.0, 1.0, 5.0), ("price_euros", 1, 7.0, None, 7.0, 7.0)],
    ),
    profiling.category_value_counts: (
        feed(
            *(
                {"company": name}
                for name in [
                    None,
                    None,
                    None,
                    "z",
                    "z",
                    "",
                    *(f"c{n:02}" for n in range(30)),
                ]
            )
        ),
        "category, n_rows, place WHERE column_name = 'company' AND place NOT BETWEEN 4 AND 29",
        [("z", 2, 1), ("", 1, 2), ("c00", 1, 3), ("c27", 1, 30)],
    ),
    profiling.product_configurations: (
        feed(
            {"cpu": None},
            {"cpu": None, "laptop_id": None},
            {"cpu": ""},
            {"product": "x"},
            *[{"product": None}] * 2,
        ),
        "*",
        [("Plume 14", 3, 2, 1, 2, 2)],
    ),
    profiling.repeated_product_examples: (
        feed(
            {"inches": 21.0},
            *[{}] * 6,
            *({"product": name} for name in ["d", "c", "b", "a", None, None]),
        ),
        "row_no, n_listings, place",
        [*((n + 1, 6, n) for n in range(1, 6)), (9, 1, 1), (10, 1, 1), (11, 1, 1)],
    ),
    ingest.csv_infer_types: (
        {
            "csv_lines": [
                {
                    "row_no": n,
                    "file_name": "a",
                    "line_no": n,
                    "raw_line": line + b"," * 8,
                }
                for n, line in enumerate(
                    [
                        b"a,,c,d,e",
                        b'-1,"2",1' + b"0" * 18 + b", 1,",
                        b"2,2.5,,2,",
                        b"x,x",
                    ],
                    1,
                )
            ]
        },
        "column_name, n_values, inferred_type WHERE field_no <= 5",
        [
            ("a", 2, "bigint"),
            (None, 2, "double"),
            ("c", 1, "double"),
            ("d", 2, "string"),
            ("e", 0, "string"),
        ],
    ),
    cleaning.drop_incomplete_rows: (
        feed(
            {"company": "", "ram": "NaN", "inches": INF},
            {"laptop_id": None},
            {"price_euros": NAN},
            {"gpu": None},
        ),
        "row_no",
        [(1,)],
    ),
    cleaning.fill_missing_labels: (
        feed(
            {"company": "  ", "gpu": None, "ram": None, "inches": None},
            {"company": "\t", "gpu": "NaN", "ram": ""},
        ),
        "company, gpu, ram, inches, n_filled",
        [("Unknown", "Unknown", "0GB", None, 3), ("\t", "NaN", "", 14.0, 0)],
    ),
    cleaning.match_error_duplicates: (
        feed(
            {"gpu": None, "inches": NAN},
            {"gpu": None, "inches": 20.0, "price_euros": 50.0, "laptop_id": None},
            {"gpu": None, "price_euros": 150_000.0},
            {"gpu": None, "inches": 20.01},
            {"price_euros": 150_000.01},
        ),
        "*",
        [(4, 4, 2, 2, None), (5, 5, 0, None, None)],
    ),
    cleaning.derive_price_bounds: (
        feed(
            *(
                {"price_euros": price}
                for price in [9.0, 9.0, 9.995, 11.0, 16.0, 16.01, NAN, INF, 0.0]
            ),
            {"type_name": "Lone", "price_euros": 1e307},
        ),
        "*",
        [
            ("Everyday", 5, 1, 9.0, 10.0, 16.0, 1),
            ("Lone", 1, 0, 1e307, 1e307, 1e307, 0),
        ],
    ),
    transform.cleaning_funnel: (
        make_valid_companies("Obrix")
        | feed(
            {"laptop_id": 1},
            {"laptop_id": 1, "company": "Obrix" + "x" * 50},
            {"laptop_id": 1, "company": None},
            {
                "laptop_id": 1,
                "company": "Obrix" + "x" * 51,
                "inches": None,
                "product": None,
            },
        ),
        "*",
        [
            ("superseded", "valid", 1, 1),
            ("loaded", "corrected", 1, 1),
            ("incomplete", "missing", 1, 1),
            ("outlier", "unmatched", 1, 0),
        ],
    ),
    spelling.correct_company_by_similarity: (
        make_valid_companies("Zuno", "Auno")
        | feed(*({"company": name} for name in [" AUNO ", "xxno", "xxxo", None])),
        "corrected_company, score",
        [("Auno", 100.0), ("Zuno", 50.0), ("xxxo", 25.0), (None, None)],
    ),
    spelling.corrected_company_counts: (
        make_valid_companies("KQ")
        | feed(*({"company": name} for name in ["KQ", "Kq", "KK", None, "x" * 51])),
        "*",
        [("KQ", True, 3, 2, 2, "KK"), ("x" * 51, False, 1, 0, 0, None)],
    ),
    spelling.company_threshold_sweep: (
        make_valid_companies("Zuno")
        | feed(*({"company": name} for name in ["Zuno", "zuno", "xxno", "xxno", None])),
        "* WHERE min_score IN (50, 60, 100)",
        [(50, 2, 3, 0), (60, 1, 1, 2), (100, 1, 1, 2)],
    ),
    spelling.compare_company_corrections: (
        make_valid_companies("Obrix", "KQ")
        | stock(
            *(
                {"laptop_id": n, "price": 1, "company": name}
                for n, name in [(1, "KQ"), (1, None), (2, "KQ")]
            )
        )
        | star(laptop(1), laptop(2))
        | feed(
            *(
                {"laptop_id": 1, "company": name}
                for name in ["Obrix", None, "Obriz", "Obriz", "Obrix Computers", "KQ"]
            ),
            {"laptop_id": 2, "company": "KQ"},
            {"laptop_id": 3, "company": "Obriz"},
        ),
        "*",
        [
            ("distance", "Obrix", 4, 3, 1, 0, 0.75),
            ("similarity", "Obrix", 4, 2, 2, 0, 0.5),
            ("blended", "Obrix", 4, 3, 1, 0, 0.75),
        ],
    ),
    dimensions.number_configurations: (
        feed(
            *(
                {"product": p, "cpu": c}
                for p, c in [
                    (None, "x"),
                    ("a", None),
                    ("a", ""),
                    ("B", "x"),
                    ("a", None),
                ]
            )
        ),
        "configuration_id, product, cpu, number_in_product, n_rows",
        [
            (1, "B", "x", 1, 1),
            (2, "a", "", 1, 1),
            (3, "a", None, 2, 2),
            (4, None, "x", 1, 1),
        ],
    ),
    changes.upsert_change_audit: (
        star(laptop(1), laptop(2))
        | {
            "laptop_changes": [
                *[
                    make_change(1, 1, 5.0),
                    make_change(2, 1, 100.004),
                    make_change(3, 1, NAN, on=2),
                ]
                * 2,
                make_change(4, 2, 100.005, ram="4GB", on=2),
                make_change(5, 2),
                make_change(6, 3),
            ]
        },
        "*",
        [
            (1, 2, 2, "unchanged", "", 100.0, 100.0),
            (2, 4, 2, "changed", "ram,price", 100.0, 100.01),
            (3, 6, 1, "inserted", "", None, 100.0),
        ],
    ),
    changes.laptop_price_history: (
        star(laptop(1))
        | {
            "laptop_changes": [
                make_change(1, 1, 70.0),
                make_change(2, 1, 80.0),
                make_change(3, 1, 80.0, on=2),
                make_change(4, 1, None, 3),
            ]
        },
        "*",
        [
            (1, 100.0, None, make_timestamp(1), None, None),
            (1, 80.0, make_timestamp(1), None, 2, 100.0),
        ],
    ),
    prices.company_flagships: (
        star(
            *map(laptop, range(20, 0, -1)),
            laptop(30, 999.0, gpu_id=9),
            laptop(31, 200.0, company="obrix"),
        ),
        "place, laptop_id",
        [(1, 31), *((n + 1, n) for n in range(1, 15))],
    ),
    prices.cheapest_ten_per_company: (
        star(*map(laptop, range(12, 0, -1)), laptop(30, 5.0), laptop(31, 5.0)),
        "laptop_id, price_rank, place",
        [(30, 1, 1), (31, 1, 2), *((n, 3, n + 2) for n in range(1, 9))],
    ),
    prices.top_priced_type_mix: (
        star(
            *(
                laptop(n, price, type_name="Top")
                for n, price in enumerate([9.0, 6.0, 6.0, 3.0])
            ),
            *(laptop(n, 1.0) for n in range(4, 11)),
        ),
        "*",
        [("Obrix", "Top", 4, 1, 3, 6.0, 6.0), ("Obrix", "Everyday", 7, 0, 0, 1.0, 1.0)],
    ),
    prices.component_brand_prices: (
        star(
            laptop(1, 1.0),
            laptop(2, 1.0, cpu_id=2),
            laptop(3, 2.0),
            laptop(4, 8.0, screen_id=9),
            laptop(5, cpu_id=9),
        ),
        "*",
        [("Zelqor", "2GHz", "Marvok", 4, 3.0, 1.5)],
    ),
    prices.storage_prices: (
        star(
            laptop(1, 1.0, memory="1TB Disk + 8GB NVMe"),
            laptop(2, memory="2GB NVMe+2GB Disk"),
            laptop(3, memory="?"),
        ),
        "*",
        [("Disk + NVMe", 2, 506.0, 50.5), ("Unknown", 1, 0.0, 100.0)],
    ),
    serving.sql_over_star: (
        star(
            *map(laptop, range(4), [1.0, 1.0, 4.0, 6.0]),
            laptop(4, 8.0, company="KQ"),
            laptop(5, 99.0, cpu_id=9),
        ),
        "laptop_id, price_rank, avg_price_by_company, avg_price_by_type",
        [(0, 3, 3.0, 4.0), (1, 3, 3.0, 4.0), (3, 1, 3.0, 4.0), (4, 1, 8.0, 4.0)],
    ),
    inventory.inventory_price_order: (
        SAMPLE_INVENTORY,
        "laptop_id, opsys IS NULL, price, n_versions, price_position",
        [
            (4, False, 100, 1, 1),
            (7, True, 200, 2, 2),
            (5, False, 200, 1, 3),
            (6, False, 300, 1, 4),
        ],
    ),
    inventory.lookup_by_price: (
        SAMPLE_INVENTORY | requests("price", {"amount": 200}, {"amount": 900}, {}),
        "request_id, n_laptops, laptop_id = 5 OR laptop_id = 7",
        [(1, 2, True), (2, 0, None), (3, 0, None)],
    ),
    inventory.price_range_ends: (
        SAMPLE_INVENTORY
        | requests(
            "range",
            *(
                {"min_price": a, "max_price": b}
                for a, b in [(200, 200), (300, 100), (None, 99)]
            ),
        ),
        "*",
        [
            (1, 7, 200, 5, 200, True),
            (2, 6, 300, 4, 100, False),
            (3, None, None, None, None, False),
        ],
    ),
    inventory.next_dearer_in_company: (
        SAMPLE_INVENTORY,
        "*",
        [
            (4, 100, 7, 200),
            (7, 200, None, None),
            (5, 200, None, None),
            (6, 300, None, None),
        ],
    ),
    topics.tag_trend_by_quarter: (
        {
            "posts": [
                post(1, ["old"], fetched=0),
                post(1, ["a", "a", None], make_timestamp(91, -1)),
                post(2, ["a"], make_timestamp(91)),
                post(3, ["b"], make_timestamp(91)),
                post(4, [], make_timestamp(200)),
                post(5, ["a"], make_timestamp(300)),
            ]
        },
        "*",
        [
            ("a", date(2024, 1, 1), 1, 1.0, None, 1),
            ("a", date(2024, 4, 1), 1, 0.5, 1.0, 1),
            ("b", date(2024, 4, 1), 1, 0.5, 0.0, 1),
            ("a", date(2024, 10, 1), 1, 1.0, None, 1),
        ],
    ),
    topics.tag_answer_activity: (
        {
            "posts": [
                *(
                    post(n, tags)
                    for n, tags in enumerate(
                        [["a", "a"], ["a", None], ["a", "b"]], start=1
                    )
                ),
                *(
                    post(n, at=make_timestamp(0, s), parent=to)
                    for n, to, s in [(4, 1, -5), (5, 2, 2.5), (6, 2, 9), (7, 8, 1)]
                ),
            ]
        },
        "*",
        [("a", 3, 2, 3, 1.25), ("b", 1, 0, 0, None)],
    ),
    topics.topic_groups: (
        make_tagged_posts(
            *["ab", "bc", "yx", "de"] * 3,
            *["a"] * 24,
            *["d"] * 28,
            *["xz"] * 2,
            ["y", None],
            "y",
        ),
        "*",
        [
            *((tag, "a", 3, 30) for tag in "abc"),
            *((tag, "x", 2, 7) for tag in "xy"),
            ("d", "d", 1, 31),
            ("e", "e", 1, 3),
            ("z", "z", 1, 2),
        ],
    ),
    topics.related_tags: (
        make_tagged_posts(*["agfedcb"] * 3, *["ah"] * 2, ["a", None]),
        "* WHERE tag IN ('a', 'h')",
        [("a", tag, 3, 0.5, place) for place, tag in enumerate("bcdef", start=1)],
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """The selected comparisons, run side by side: on tables this small a job leaves most cores idle."""
    folder = tmp_path_factory.mktemp("by-hand")

    def compare(job):
        tables, selection, expected = CASES[job]
        columns, _, condition = selection.partition(" WHERE ")
        result = job(spark, write_tables(folder / job.__name__, **tables))
        assert_rows(
            result.filter(condition or "true").selectExpr(*columns.split(", ")),
            expected,
        )

    selected = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {job: pool.submit(compare, job) for job in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_result_is_as_worked_out(comparisons, job):
    comparisons[job].result()
