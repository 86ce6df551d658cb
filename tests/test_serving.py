"""Tests for loading CSV files into a database and querying the star schema with SQL. All listings are synthetic."""

import re
from contextlib import closing
from threading import Lock
from unittest import mock

import pytest

from shelfmill import schemas
from shelfmill.operators.profiling import quality_report
from shelfmill.operators.vocabulary import Vocabulary
from shelfmill.plans import loads, prices, serving
from shelfmill.plans.cleaning import Bounds, CleaningRules
from shelfmill.plans.star import DIMENSIONS, Star
from shelfmill.sources.csv_files import export_csv
from shelfmill.sources.database import Database
from shelfmill.sources.versioned import Quarantine, Table
from tests.support import (
    assert_rows,
    frame,
    listing,
    get_physical_plan,
    settings,
    read_table_rows,
    values,
)

PRODUCT = 'Écran 15", 日本語\nsecond line'


def test_database_load_preserves_text_applies_custom_rules_and_is_idempotent(
    spark, tmp_path
):
    listings = [
        listing(1, product=PRODUCT, company="Obriz"),
        listing(2, company="Obrzz", price_euros=900.0, cpu="Aaron One 1GHz"),
        listing(3, price_euros=900.01),
        listing(4, opsys=""),
    ]
    path = export_csv(
        frame(spark, schemas.NUMBERED_LISTING, listings), str(tmp_path), "feed"
    )
    rules = CleaningRules(
        Vocabulary.of(spark, ["Obrix"]), max_distance=1, bounds=Bounds(max_price=900)
    )
    database = Database.from_url(f"sqlite://{tmp_path}/shop.sqlite")
    dumps = []
    for _ in range(2):
        ranked = serving.load_csv_into_database(
            spark, path, "UTF-8", database, rules, str(tmp_path)
        )
        with closing(database.connect()) as connection:
            dumps.append(list(connection.iterdump()))

    assert dumps[0] == dumps[1]
    assert_rows(
        ranked.select("company", "product", "price_rank"),
        [("Obrix", PRODUCT, 1), ("Obrzz", "Plume 14", 1)],
    )
    assert values(Quarantine(spark, tmp_path, "listings").read(), "reason") == [
        "bad_price",
        "missing:opsys",
    ]
    reports = [
        Table(spark, tmp_path / "reports" / f"quality_{stage}").read()
        for stage in ("before", "after")
    ]
    assert [report.first().n_rows for report in reports] == [4, 3]


def load(spark, listings, rules, output_dir):
    database = Database.from_url(f"sqlite://{output_dir}/shop.sqlite")
    serving.load_into_database(
        frame(spark, schemas.NUMBERED_LISTING, listings),
        rules,
        database,
        str(output_dir),
    )


def assert_quality_report(spark, output_dir, stage, n_rows, missing, duplicates):
    expected = [
        (name, n_rows, missing.get(name, 0), duplicates.get(name))
        for name in schemas.NUMBERED_LISTING.names
    ]
    report = Table(spark, output_dir / "reports" / f"quality_{stage}").read()
    assert report.columns == ["column_name", "n_rows", "n_missing", "n_repeated_values"]
    assert_rows(report, expected)


def test_before_and_after_quality_reports_share_scans(spark, rules, tmp_path):
    edge_cases = [
        *[listing(1, product="Twice", ram=None, weight=None)] * 2,
        listing(2, laptop_id=None, product=None, company=None),
        listing(3, laptop_id=None, product=None, company=None, inches=float("nan")),
        listing(4, laptop_id=10, product="", ram="much"),
    ]
    scans, stdout_lock = [], Lock()

    def record_scans(*args):
        report = quality_report(*args)
        # Plans are captured from stdout, which all threads share.
        with stdout_lock:
            scans.extend(
                re.findall(
                    r"^\(\d+\) Scan parquet", get_physical_plan(report), re.MULTILINE
                )
            )
        return report

    with mock.patch.object(loads, "quality_report", record_scans):
        load(spark, [*edge_cases, listing(10), listing(11)], rules, tmp_path)

    assert len(scans) == 2
    missing = {
        "laptop_id": 2,
        "product": 2,
        "company": 2,
        "ram": 2,
        "weight": 2,
        "inches": 1,
    }
    assert_quality_report(
        spark, tmp_path, "before", 7, missing, {"laptop_id": 3, "product": 3}
    )
    missing = {"laptop_id": 1, "product": 1, "company": 1}
    assert_quality_report(
        spark, tmp_path, "after", 5, missing, {"laptop_id": 1, "product": 2}
    )


@pytest.mark.parametrize("n_outliers", [0, 1])
def test_quality_reports_are_written_when_output_is_empty(
    spark, rules, tmp_path, n_outliers
):
    load(spark, [listing(1, inches=88.0)] * n_outliers, rules, tmp_path)
    for stage, n_rows in [("before", n_outliers), ("after", 0)]:
        assert_quality_report(
            spark, tmp_path, stage, n_rows, {}, {"laptop_id": 0, "product": 0}
        )


def test_ranks_are_joined_before_dimension_attributes(spark):
    def make_laptop(laptop_id, price, **overrides):
        ids = {"laptop_id": laptop_id, "cpu_id": 1, "gpu_id": 1, "screen_id": 1}
        return ids | {"company": "Obrix", "price": price} | overrides

    edge_cases = [
        make_laptop(0, 1_000.0),
        make_laptop(-1, 2_000.0, cpu_id=77),
        make_laptop(-2, 9.0, company=None),
        make_laptop(-3, None),
    ]
    laptops = frame(
        spark,
        schemas.LAPTOP,
        [make_laptop(n, 1_000.0 - n) for n in range(200)] + edge_cases,
    )
    star = Star(
        laptops,
        {
            table: frame(spark, schema, [{table.id: 1}])
            for table, schema in DIMENSIONS.items()
        },
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        ranked = prices.rank_within_company(star)
        shuffle_inputs = re.findall(
            r"Exchange\nInput (.*)\nArguments: hashpartitioning",
            get_physical_plan(ranked),
        )
        expected = [(0, 1), (0, 1), *((n, n + 2) for n in range(1, 200))]
        assert_rows(ranked.select("laptop_id", "price_rank"), expected)
    assert shuffle_inputs and "cpu_model" not in "".join(shuffle_inputs)


def test_star_sql_is_isolated_from_session_temp_views(spark, awkward_tables):
    session = spark.newSession()
    session.range(1).createTempView("laptop")
    query = "WITH ids AS (SELECT laptop_id FROM laptop) SELECT *, '{cpu}' FROM ids ORDER BY 1 DESC -- all of them\n;"
    actual = Star.read(session, awkward_tables).sql(query).collect()
    stored_ids = sorted(
        (row["laptop_id"] for row in read_table_rows(awkward_tables, "stored_laptops")),
        reverse=True,
    )
    assert actual == [(laptop_id, "{cpu}") for laptop_id in stored_ids]
    assert [table.name for table in session.catalog.listTables()] == ["laptop"]
    assert values(session.table("laptop")) == [0]
