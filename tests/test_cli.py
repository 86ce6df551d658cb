"""Tests for the CLI, run in-process with the shared test Spark session."""

import sqlite3
from contextlib import closing

import pytest

from shelfmill import catalogue, cli
from shelfmill.plans.cleaning import TEXT_COLUMNS
from shelfmill.sources.versioned import Quarantine, Table
from tests.support import (
    assert_rows,
    to_csv_bytes,
    listing,
    read_table_rows,
    values,
    write_parquet,
    write_tables,
)


@pytest.fixture
def shelfmill(spark, capsys):
    def run_cli(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_cli


def test_lists_all_jobs_with_descriptions(shelfmill):
    output = shelfmill("jobs")
    assert {
        "etl_csv_to_star",
        "lookup_by_id",
        "stream_tag_popularity",
    } <= catalogue.jobs().keys()
    assert all(
        f" {name} " in output and catalogue.get_job_description(job) in output
        for name, job in catalogue.jobs().items()
    )


def test_runs_job_with_options_and_saves_result(
    spark, shelfmill, tiny_tables, tmp_path
):
    options = ("bounds.max_inches=12", "bounds.min_price=300.5")
    assert "weight_kg" in shelfmill(
        "run", "remove_outliers_strict", tiny_tables, *options, "--save", tmp_path
    )
    saved_df = Table(spark, tmp_path).read()
    assert (
        max(values(saved_df, "inches")) <= 12
        and min(values(saved_df, "price_euros")) >= 300.5
    )
    assert "only showing top 1 row" in shelfmill("show", tmp_path, "--rows", 1)


@pytest.mark.parametrize(
    "arguments",
    [
        ("run", "no_such_job", "data"),
        ("run", "sample_tenth", "data", "size=1"),
        ("run", "quarantine_outliers", "data", "bounds.colour=1"),
        ("watch", "requests", "landing", "out"),
    ],
)
def test_invalid_arguments_exit_with_usage_message(capsys, arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage:" in capsys.readouterr().err


def test_loaded_csv_can_be_queried_and_exported_to_database(shelfmill, tmp_path):
    # 'Obriz' is an intentional typo.
    (tmp_path / "a.csv").write_bytes(
        to_csv_bytes([listing(1, company="Obriz"), listing(2, price_euros=1201.0)])
    )
    shelfmill(
        "load-csv",
        tmp_path / "a.csv",
        tmp_path / "star",
        "--companies",
        "Obrix",
        "KQ",
        "--quiet",
    )
    query = "SELECT company, cpu_brand, avg(price) FROM laptop JOIN cpu USING (cpu_id) GROUP BY ALL"
    assert "Obrix|Zelqor|1000.0" in shelfmill("sql", tmp_path / "star", query).replace(
        " ", ""
    )

    shelfmill("send", tmp_path / "star", f"sqlite://{tmp_path}/shop.sqlite")
    with closing(sqlite3.connect(tmp_path / "shop.sqlite")) as connection:
        assert connection.execute("SELECT laptop_id, price FROM laptop").fetchall() == [
            (1, 799.0),
            (2, 1201.0),
        ]
    output = shelfmill("sql", f"sqlite://{tmp_path}/shop.sqlite", query, "--database")
    assert "Obrix|Zelqor|1000.0" in output.replace(" ", "")


def test_all_cleaning_jobs_accept_threshold_options(spark, shelfmill, tmp_path):
    jobs = catalogue.jobs()
    cleaning_jobs = [
        "clean_laptop_feed",
        "transform_laptop_feed",
        "cleaning_funnel",
        "stream_feed_to_star",
    ]
    for name in cleaning_jobs + [name for name in jobs if name.startswith("etl_")]:
        assert {"max_distance", "bounds"} <= catalogue.options(jobs[name]).keys()

    # The company name typos are intentional.
    feed = [
        listing(1, company="Obriz"),
        listing(2, company="Obrzz"),
        listing(3, inches=15.0),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        laptop_feed=feed,
        valid_companies=[{"company": "Obrix", "list_pos": 1}],
    )
    shelfmill(
        "run",
        "clean_laptop_feed",
        data_dir,
        "max_distance=1",
        "bounds.max_inches=14",
        "--save",
        tmp_path / "a",
    )
    write_parquet(tmp_path / "new" / "0.parquet", "laptop_feed", feed)
    threshold_options = ("--max-distance", 1, "--max-inches", 14)
    shelfmill(
        "watch",
        "listings",
        tmp_path / "new",
        tmp_path / "b",
        "--data-dir",
        data_dir,
        *threshold_options,
    )
    for output_dir in ("a", "b/laptop"):
        assert values(Table(spark, tmp_path / output_dir).read(), "company") == [
            "Obrix",
            "Obrzz",
        ]


def test_loads_utf8_csv_and_quarantines_undecodable_lines(spark, shelfmill, tmp_path):
    latin1_csv = to_csv_bytes([listing(1, product="Écran")])
    (tmp_path / "a.csv").write_bytes(
        latin1_csv.decode("latin-1").encode() + latin1_csv.splitlines()[1]
    )
    shelfmill(
        "load-csv",
        tmp_path / "a.csv",
        tmp_path / "star",
        "--encoding",
        "utf-8",
        "--companies",
        "Obrix",
    )
    assert values(Table(spark, tmp_path / "star" / "laptop").read(), "product") == [
        "Écran"
    ]
    assert values(Quarantine(spark, tmp_path / "star", "lines").read(), "reason") == [
        "encoding"
    ]


def test_lists_obsolete_directories_without_deleting_them(spark, shelfmill, tmp_path):
    table = Table(spark, tmp_path)
    first_version_df = table.replace(spark.range(1))
    obsolete_dirs = table.folders()
    table.replace(spark.range(2))
    assert shelfmill("obsolete", tmp_path).split() == obsolete_dirs and values(
        first_version_df
    ) == [0]


def test_loading_inventory_with_injected_errors_recovers_valid_laptops(
    spark, shelfmill, tiny_tables, tmp_path
):
    shelfmill(
        "run",
        "dirtify_inventory",
        tiny_tables,
        f"output={tmp_path}",
        "n_copies=2",
        "--quiet",
    )
    (export_dir,) = tmp_path.glob("exports/*")
    companies = [
        row["company"] for row in read_table_rows(tiny_tables, "valid_companies")
    ]
    output_dir = tmp_path / "detail"
    shelfmill(
        "load-csv",
        export_dir,
        tmp_path / "star",
        "--dirtied",
        "--quiet",
        "--save",
        output_dir,
        "--companies",
        *companies,
    )
    # RAM that isn't a multiple of 4 GB is rejected as implausible, even in an unmodified source row.
    expected_ids = {
        row["laptop_id"]
        for row in read_table_rows(tiny_tables, "inventory")
        if all(row[name] is not None for name in (*TEXT_COLUMNS, "inches"))
        and int((row["ram"] or "0GB")[:-2]) % 4 == 0
    }
    assert values(Table(spark, output_dir).read()) == sorted(expected_ids)


def test_processes_lookup_requests_in_batch_and_streaming_modes(
    spark, shelfmill, tiny_tables, tmp_path
):
    (tmp_path / "stock.csv").write_bytes(to_csv_bytes([listing(7, price_euros=900)]))
    request = {"request_id": 1, "kind": "id", "laptop_id": 7}
    write_parquet(tmp_path / "asked" / "0.parquet", "lookup_requests", [request])
    shelfmill("answer", tmp_path / "stock.csv", tmp_path / "asked", tmp_path / "batch")
    shelfmill(
        "watch",
        "requests",
        tmp_path / "asked",
        tmp_path / "stream",
        "--data-dir",
        tiny_tables,
    )
    assert_rows(
        Table(spark, tmp_path / "batch" / "answers").read(), [(1, "id", True, 7, None)]
    )
    assert_rows(
        Table(spark, tmp_path / "stream" / "answers").read(),
        [(1, "id", False, None, None)],
    )
