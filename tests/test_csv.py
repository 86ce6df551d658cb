"""Tests for strict CSV parsing and lossless CSV export. The malformed lines are synthetic test data."""

import csv
import gzip
import re
from pathlib import Path

from shelfmill import schemas
from shelfmill.plans import ingest
from shelfmill.plans.inventory import Inventory, run_requests
from shelfmill.sources.csv_files import export_csv, read_csv, read_export
from shelfmill.sources.csv_lines import read_lines
from shelfmill.sources.versioned import Quarantine, Table
from tests.support import (
    assert_rows,
    assert_dataframes_equal,
    to_csv_bytes,
    frame,
    listing,
    settings,
    read_table_rows,
    values,
)


def test_ingests_latin_1_files_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    quoted_listing = listing(2, company="Ulmaré", product='Plume 15", Édition\\')
    (input_dir / "a.csv").write_bytes(
        to_csv_bytes([listing(1), quoted_listing], line_end="\r\n")
        + b'3,"open quote\r\n\r\n'
    )
    (input_dir / "b.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([listing(4, inches="big"), listing(5, ram=None)]))
    )

    ingested_df = ingest.ingest(spark, str(input_dir), str(tmp_path / "out"))
    expected = [
        listing(1) | {"row_no": 2},
        quoted_listing | {"row_no": 3},
        listing(5, ram=None) | {"row_no": 8},
    ]
    assert_rows(ingested_df, [row.values() for row in expected])
    rejected_df = (
        Quarantine(spark, tmp_path / "out", "lines")
        .read()
        .select("file_name", "line_no", "reason")
    )
    assert_rows(
        rejected_df,
        [("a.csv", 4, "shape"), ("a.csv", 5, "shape"), ("b.csv.gz", 2, "inches")],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, as_if_large):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{name} {n}\n" for n in range(1, 601)))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        lines = sorted(read_lines(spark, str(tmp_path)).collect())
    expected = [
        (name, n, f"{name} {n}".encode())
        for name in ("a.csv", "b.csv")
        for n in range(1, 601)
    ]
    assert [tuple(line) for line in lines] == [
        (row_no, *line) for row_no, line in enumerate(expected, start=1)
    ]


def test_every_non_header_line_is_accepted_or_rejected(spark, awkward_tables, tmp_path):
    accepted = values(ingest.read_laptop_csv(spark, awkward_tables, str(tmp_path)))
    rejected = values(Quarantine(spark, tmp_path, "lines").read())
    lines = read_table_rows(awkward_tables, "csv_lines")
    assert sorted(accepted + rejected) == sorted(
        line["row_no"] for line in lines if line["line_no"] != 1
    )


def test_long_fields_are_not_truncated(spark):
    product = 'say "hi", ' * 30_000
    lines = [
        (1, "a.csv", 2, to_csv_bytes([listing(1, product=product)]).splitlines()[1])
    ]
    parsed_df = ingest.LISTING_CSV.parse(frame(spark, "csv_lines", lines))
    assert values(parsed_df, "product") == [product]


def test_exports_are_timestamped_and_never_overwritten(spark, tmp_path):
    export_dir = tmp_path / "not" / "yet" / "there"
    paths = [
        export_csv(spark.range(n), str(export_dir), "laptops", single_file=n == 3)
        for n in (1, 2, 3)
    ]
    assert sorted(map(str, export_dir.glob("[!.]*"))) == paths
    assert all(
        re.fullmatch(r"laptops_\d{14}(\.csv)?", Path(path).name) for path in paths
    )
    assert [
        read_export(spark, path, spark.range(1).schema).count() for path in paths
    ] == [1, 2, 3]
    assert Path(paths[2]).is_file()


def test_export_is_compatible_with_standard_csv_reader(spark, tmp_path):
    texts = ['15", "big"', " spaced ", "back\\slash\\", "two\nlines", "NaN", "é😀"]
    path = export_csv(
        frame(spark, "n long, text string", enumerate(texts)),
        str(tmp_path),
        "texts",
        single_file=True,
    )
    with open(path, newline="", encoding="utf-8") as file:
        assert {int(row["n"]): row["text"] for row in csv.DictReader(file)} == dict(
            enumerate(texts)
        )


def test_exact_export_distinguishes_null_from_empty_string_and_nan(spark, tmp_path):
    df = frame(
        spark,
        "text string, number double",
        [("", float("nan")), (None, None), ('""', 0.0), ("\\N", 1.0)],
    )
    assert_dataframes_equal(
        read_export(spark, export_csv(df, str(tmp_path), "odd", exact=True), df.schema),
        df,
    )


def test_infers_schema_from_latin_1_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(to_csv_bytes([listing(1, company="Ulmaré")]))
    df = read_csv(spark, tmp_path, encoding="ISO-8859-1")
    assert (
        df.dtypes[:2] == [("laptop_id", "int"), ("company", "string")]
        and df.dtypes[-1][1] == "double"
    )
    assert values(df, "company") == ["Ulmaré"]


def test_runs_lookup_requests_against_inventory_csv(spark, tmp_path):
    laptop_prices = [
        (11, 1339),
        (12, 898),
        (13, 575),
        (14, 2537),
        (15, 1803),
        (16, "12.50"),
        (None, 100),
    ]
    path = tmp_path / "stock.csv"
    path.write_bytes(
        to_csv_bytes(
            listing(laptop_id, price_euros=price) for laptop_id, price in laptop_prices
        )
    )
    expected = {
        ("id", 14, None, None, None): (True, 14, None),
        ("id", 16, None, None, None): (False, None, None),
        ("price", None, 1803, None, None): (True, 15, None),
        ("promotion", None, 898 + 575, None, None): (True, None, None),
        ("promotion", None, 898 + 898, None, None): (True, None, None),
        ("promotion", None, 1000, None, None): (False, None, None),
        ("above", None, 1339, None, None): (True, 15, None),
        ("above", None, 2537, None, None): (False, None, None),
        ("range", None, None, 2000, 2538): (True, 14, 14),
        ("range", None, None, 600, 800): (True, 12, 13),
    }
    requests_df = frame(
        spark,
        schemas.TABLES["lookup_requests"],
        [(n, *query, None) for n, query in enumerate(expected)],
    )

    output_dir = str(tmp_path / "out")
    results_df = run_requests(
        Inventory.from_csv(spark, str(path), output_dir), requests_df, output_dir
    )
    assert_rows(
        results_df,
        [(n, query[0], *result) for n, (query, result) in enumerate(expected.items())],
    )
    assert_dataframes_equal(results_df, Table(spark, f"{output_dir}/answers").read())
    assert values(Quarantine(spark, output_dir, "lines").read(), "reason") == [
        "laptop_id",
        "price",
    ]
