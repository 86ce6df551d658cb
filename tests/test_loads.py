"""Tests for load side outputs, failure recovery and idempotency.

All listings, including misspelled company names, are synthetic.
"""

from contextlib import closing
from datetime import datetime, timezone
from functools import partial

import pytest

from shelfmill import schemas
from shelfmill.operators.constraints import ConstraintViolation
from shelfmill.operators.vocabulary import Vocabulary
from shelfmill.plans import (
    changes,
    changes_sql,
    cleaning,
    dimensions,
    loads,
    prices,
    spelling,
    transform,
)
from shelfmill.plans.cleaning import Bounds, CleaningRules
from shelfmill.plans.monthly import MonthlyLoad
from shelfmill.plans.star import CPU, Star, StarStore
from shelfmill.sources.csv_files import read_csv
from shelfmill.sources.versioned import Quarantine, Table
from tests.support import (
    as_dict,
    assert_matches_sql,
    assert_rows,
    assert_dataframes_equal,
    to_csv_bytes,
    frame,
    listing,
    run_sql,
    stopped_before_commit,
    read_table_rows,
    values,
)

LISTINGS = [
    listing(1, company="Obriz"),
    listing(2, cpu="Marvok Tern 3GHz", price_euros=1200.005, weight=None),
    listing(3, laptop_id=1, company="KQ", gpu="Aldo X", price_euros=500.0),
    listing(4, inches=88.0, cpu=None),
    listing(5, opsys=None),
]


def collect_star_tables(star):
    return {name: sorted(df.collect()) for name, df in star.tables.items()}


def feed(spark, listings):
    return frame(spark, schemas.NUMBERED_LISTING, listings)


def test_csv_load_writes_tables_quarantines_reports_and_exports(spark, rules, tmp_path):
    source = tmp_path / "listings.csv"
    target = tmp_path / "star"
    source.write_bytes(to_csv_bytes(LISTINGS) + b"cut,line\n")
    stored = collect_star_tables(loads.load_csv(spark, str(source), rules, str(target)))

    assert stored["cpu"] == [
        (1, "Marvok", "Tern", "3GHz"),
        (2, "Zelqor", "Pulsar k5", "2.5GHz"),
    ]
    assert stored["gpu"] == [(1, "Aldo", "X"), (2, "Marvok", "Cindra R 500")]
    assert stored["screen_resolution"] == [(1, "1920x1080", "Full HD")]
    laptops = [(*row[:5], row.weight_kg, row.price) for row in stored["laptop"]]
    assert laptops == [
        (1, 2, 1, 1, "KQ", 1.5, 500.0),
        (2, 1, 2, 1, "Obrix", 0.0, 1200.01),
    ]

    assert values(Quarantine(spark, target, "lines").read(), "line_text") == [
        "cut,line"
    ]
    rejected = as_dict(
        Quarantine(spark, target, "listings").read(), "laptop_id", "reason"
    )
    assert rejected == {4: "bad_inches,missing:cpu", 5: "missing:opsys"}

    before, after = (
        Table(spark, target / "reports" / f"quality_{stage}").read()
        for stage in ("before", "after")
    )
    assert_rows(before.filter("column_name = 'laptop_id'"), [("laptop_id", 5, 0, 1)])
    assert_rows(before.filter("column_name = 'weight'"), [("weight", 5, 1, None)])
    assert_rows(after.filter("column_name = 'weight_kg'"), [("weight_kg", 4, 0, None)])

    exported = {
        path.name.rpartition("_")[0]: read_csv(spark, path).count()
        for path in (target / "exports").iterdir()
    }
    assert exported == {
        "transformed": 4,
        "laptop": 2,
        "cpu": 2,
        "gpu": 2,
        "screen_resolution": 1,
    }
    assert (
        collect_star_tables(loads.load_csv(spark, str(source), rules, str(target)))
        == stored
    )


def test_retried_load_preserves_foreign_keys_and_matches_uninterrupted_load(
    spark, rules, tmp_path
):
    baseline = StarStore(spark, tmp_path / "whole")
    interrupted = StarStore(spark, tmp_path / "stopped")
    loads.load_listings(feed(spark, LISTINGS), rules, baseline)

    interrupted.create()
    for table in ("gpu", "laptop"):
        with stopped_before_commit(f"{interrupted.path}/{table}"):
            loads.load_listings(feed(spark, LISTINGS), rules, interrupted)
        assert interrupted.laptops.read().isEmpty()
    loads.load_listings(feed(spark, LISTINGS), rules, interrupted)
    assert collect_star_tables(interrupted.read()) == collect_star_tables(
        baseline.read()
    )

    loads.load_listings(
        feed(spark, [listing(9, laptop_id=2, cpu="Aaron One 1GHz")]), rules, interrupted
    )
    updated = collect_star_tables(interrupted.read())
    assert updated["cpu"] == [
        *collect_star_tables(baseline.read())["cpu"],
        (3, "Aaron", "One", "1GHz"),
    ]
    assert [(row.laptop_id, row.cpu_id) for row in updated["laptop"]] == [
        (1, 2),
        (2, 3),
    ]


def test_upsert_rejects_unknown_cpu_id(spark, awkward_tables, tmp_path):
    star = Star.read(spark, awkward_tables)
    store = StarStore(spark, tmp_path)
    store.create(star)
    with pytest.raises(ConstraintViolation, match="unknown:cpu_id"):
        store.upsert_laptops(
            star.laptops.withColumn(CPU.id, star.laptops[CPU.id] + 100)
        )
    assert_dataframes_equal(store.laptops.read(), star.laptops)


def test_price_reports_are_written_from_the_store(spark, awkward_tables, tmp_path):
    star = Star.read(spark, awkward_tables)
    loads.write_price_reports(star, str(tmp_path))
    for job in (
        prices.avg_price_by_company,
        prices.avg_price_by_type,
        prices.most_expensive_laptops,
        prices.cheapest_laptops,
        prices.price_rank_in_company,
    ):
        assert_dataframes_equal(
            Table(spark, tmp_path / "reports" / job.__name__).read(),
            job(spark, awkward_tables),
        )


def make_dated_listing(row_no, month, **overrides):
    return listing(row_no, **overrides) | {
        "listed_at": month and datetime(2024, month, 5, tzinfo=timezone.utc)
    }


def test_monthly_load_resumes_after_interrupted_writes(spark, rules, tmp_path):
    listings = [
        make_dated_listing(9, 1, laptop_id=1, price_euros=100.0),
        make_dated_listing(2, 1, laptop_id=2, price_euros=200.0),
        make_dated_listing(3, 2, laptop_id=1, price_euros=400.0, cpu="Aaron One 1GHz"),
        make_dated_listing(4, 3, inches=88.0),
        make_dated_listing(5, None, laptop_id=3, price_euros=900.0),
    ]

    def make_load():
        return MonthlyLoad(frame(spark, "laptop_feed", listings), rules, str(tmp_path))

    with stopped_before_commit(tmp_path / "load_record", n_commits=1):
        make_load().run()
    with stopped_before_commit(tmp_path / "laptop"):
        make_load().run()
    assert values(Table(spark, tmp_path / "load_record").read()) == [
        "2024-01",
        "2024-02",
    ]

    expected = [
        ("2024-01", 2, 2, 2, 0, 2, 150.0),
        ("2024-02", 1, 1, 0, 1, 2, 300.0),
        ("2024-03", 1, 0, 0, 0, 2, 300.0),
        ("none", 1, 1, 1, 0, 3, 500.0),
    ]
    assert_rows(make_load().run(), expected)
    assert list(make_load().steps()) == []
    stored = (
        StarStore.open(spark, tmp_path)
        .read()
        .laptops.select("laptop_id", "cpu_id", "price")
    )
    assert_rows(stored, [(1, 1, 400.0), (2, 2, 200.0), (3, 2, 900.0)])


def test_incremental_monthly_load_matches_full_load(spark, rules, tmp_path):
    initial = [
        make_dated_listing(1, 1),
        make_dated_listing(5, 2, laptop_id=2, price_euros=400.0),
        make_dated_listing(6, 4),
        make_dated_listing(7, None),
    ]
    late = [
        make_dated_listing(8, 1, laptop_id=2, price_euros=100.0),
        make_dated_listing(0, 1, laptop_id=1, price_euros=60.0),
        make_dated_listing(9, 1, cpu="Aaron One 1GHz"),
        make_dated_listing(10, 3, laptop_id=6),
        make_dated_listing(11, None, inches=88.0),
    ]

    def make_load(listings, dir_name):
        return MonthlyLoad(
            frame(spark, "laptop_feed", listings), rules, str(tmp_path / dir_name)
        )

    make_load(initial, "twice").run()
    assert {step.batch for step in make_load(initial + late, "twice").steps()} == {
        "2024-01",
        "2024-03",
        "none",
    }
    assert_dataframes_equal(
        make_load(initial + late, "twice").run(),
        make_load(initial + late, "once").run(),
    )
    incremental, full = (
        StarStore.open(spark, tmp_path / name).read().detail()
        for name in ("twice", "once")
    )
    assert_dataframes_equal(incremental, full)
    assert as_dict(incremental, "laptop_id", "price") == {
        1: 799.0,
        2: 400.0,
        6: 799.0,
        7: 799.0,
        9: 799.0,
    }
    assert values(
        Quarantine(spark, tmp_path / "twice", "listings").read(), "row_no"
    ) == [11]


def stop_after_upsert(load, batch):
    with closing(load.steps()) as steps:
        assert any(step.batch == batch for step in steps)


def test_restart_does_not_duplicate_quarantined_rows_or_batch_prices(
    spark, rules, tmp_path
):
    listings = [
        *[make_dated_listing(1, 1, price_euros=100.0)] * 2,
        make_dated_listing(2, 2, laptop_id=1, price_euros=300.0),
        make_dated_listing(3, 2, laptop_id=1, price_euros=200.0),
        make_dated_listing(4, 2, laptop_id=None),
        make_dated_listing(5, 2, company=None),
        make_dated_listing(6, None, product="", price_euros=400.0),
    ]
    make_load = partial(
        MonthlyLoad, frame(spark, "laptop_feed", listings), rules, str(tmp_path)
    )
    stop_after_upsert(make_load(), "2024-02")

    expected = [
        ("2024-01", 2, 2, 1, 0, 1, 100.0),
        ("2024-02", 4, 2, 0, 1, 1, 200.0),
        ("none", 1, 1, 1, 0, 2, 300.0),
    ]
    assert_rows(make_load().run(), expected)
    assert values(
        Table(spark, tmp_path / "quarantine" / "listings").read(), "row_no"
    ) == [4, 5]
    assert values(Table(spark, tmp_path / "batch_prices").read(), "row_no") == [1, 3, 6]


def test_resumed_load_includes_late_rows_in_metrics(spark, rules, tmp_path):
    initial = [
        make_dated_listing(1, 1, price_euros=100.0),
        make_dated_listing(2, 2, laptop_id=1, price_euros=300.0),
    ]
    late = [
        make_dated_listing(3, 2, laptop_id=1, price_euros=200.0),
        make_dated_listing(4, 2, price_euros=600.0),
    ]
    stop_after_upsert(
        MonthlyLoad(frame(spark, "laptop_feed", initial), rules, str(tmp_path)),
        "2024-01",
    )
    load_record = MonthlyLoad(
        frame(spark, "laptop_feed", initial + late), rules, str(tmp_path)
    ).run()
    assert_rows(
        load_record,
        [("2024-01", 1, 1, 1, 0, 1, 100.0), ("2024-02", 3, 3, 1, 1, 2, 400.0)],
    )


def test_interruption_between_late_batches_loses_no_data(spark, rules, tmp_path):
    initial = [make_dated_listing(1, 1), make_dated_listing(2, 2)]
    late = [make_dated_listing(3, 1), make_dated_listing(4, 2)]
    MonthlyLoad(frame(spark, "laptop_feed", initial), rules, str(tmp_path)).run()
    make_load = partial(
        MonthlyLoad, frame(spark, "laptop_feed", initial + late), rules, str(tmp_path)
    )
    with stopped_before_commit(tmp_path / "laptop", n_commits=1):
        make_load().run()
    assert_rows(
        make_load().run(),
        [("2024-01", 2, 2, 2, 0, 2, 799.0), ("2024-02", 2, 2, 2, 0, 4, 799.0)],
    )
    assert values(StarStore.open(spark, tmp_path).read().laptops) == [1, 2, 3, 4]


def test_initial_monthly_load_reads_feed_once(spark, rules, tmp_path):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    listings = frame(
        spark, "laptop_feed", [make_dated_listing(1, 1), make_dated_listing(2, None)]
    )
    assert_rows(MonthlyLoad(listings.limit(0), rules, str(tmp_path)).run(), [])
    MonthlyLoad(
        listings.mapInArrow(count_rows, listings.schema), rules, str(tmp_path)
    ).run()
    assert n_read.value == 2


def test_load_and_export_reads_feed_once(spark, rules, tmp_path):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    loads.load_and_export(
        feed(spark, LISTINGS).mapInArrow(count_rows, schemas.NUMBERED_LISTING),
        rules,
        str(tmp_path),
    )
    assert n_read.value == len(LISTINGS)


def test_upsert_retries_are_idempotent_and_quarantine_invalid_changes(
    spark, awkward_tables, tmp_path
):
    with stopped_before_commit(tmp_path / "laptop", n_commits=1):
        changes.upsert_laptops(spark, awkward_tables, str(tmp_path))
    for _ in range(2):
        merged = changes.upsert_laptops(spark, awkward_tables, str(tmp_path))
    assert_matches_sql(merged, awkward_tables, changes_sql.MERGED_LAPTOPS)

    reasons = as_dict(
        Quarantine(spark, tmp_path, "changes").read(), "change_id", "reason"
    )
    for change in read_table_rows(awkward_tables, "laptop_changes"):
        reason = reasons.get(change["change_id"], "")
        assert ("missing:ram" in reason) == (change["ram"] is None)
        assert ("unknown:cpu_id" in reason) == (change["cpu_id"] == 77)
        assert ("not_finite:price" in reason) == (
            str(change["price"]) in ("nan", "inf")
        )


def test_cleaning_applies_custom_rules_and_writes_reports(spark, tmp_path):
    strict_rules = CleaningRules(
        Vocabulary.of(spark, ["Obrix"]), max_distance=1, bounds=Bounds(max_price=1_000)
    )
    cleaned = cleaning.run_cleaning(feed(spark, LISTINGS), strict_rules, str(tmp_path))
    assert as_dict(cleaned, "row_no", "company") == {1: "Obrix", 3: "KQ", 5: "Obrix"}
    assert_rows(
        Table(spark, tmp_path / "reports" / "row_counts").read(),
        [("before", 5), ("after", 3)],
    )
    quality = (
        Table(spark, tmp_path / "reports" / "quality_after")
        .read()
        .filter("n_missing + n_repeated_values > 0")
    )
    assert_rows(quality, [("laptop_id", 3, 0, 1), ("product", 3, 0, 1)])


def test_outliers_and_routed_listings_are_written_with_all_columns(
    spark, awkward_tables, tmp_path
):
    flagged = cleaning.quarantine_outliers(spark, awkward_tables, str(tmp_path))
    quarantined = Quarantine(spark, tmp_path, "outliers").read()
    assert_dataframes_equal(flagged, quarantined)
    assert set(schemas.TABLES["laptop_feed"].names) < set(quarantined.columns)

    spelling.split_by_valid_company(spark, awkward_tables, str(tmp_path))
    partition_dirs = sorted(tmp_path.glob("listings/*/status=*"))
    assert [path.name for path in partition_dirs] == [
        "status=invalid",
        "status=missing",
        "status=valid",
    ]
    assert_dataframes_equal(
        spark.read.parquet(*map(str, partition_dirs)),
        spark.read.parquet(f"{awkward_tables}/laptop_feed.parquet"),
    )


def test_transform_export_preserves_previous_exports(spark, rules, tmp_path):
    for n_rows in (1, 2):
        transformed = transform.run_transform(
            feed(spark, LISTINGS[:n_rows]), rules, str(tmp_path)
        )
    first, second = (
        read_csv(spark, path, transformed.schema)
        for path in sorted(tmp_path.glob("exports/laptops_*"))
    )
    assert first.count() == 1
    assert_dataframes_equal(second, transformed)


def test_each_dimension_is_written_and_exported_with_its_id_first(spark, tmp_path):
    dimensions.write_dimensions(feed(spark, LISTINGS), str(tmp_path))
    for name, schema, n_members in [("cpu", schemas.CPU, 2), ("gpu", schemas.GPU, 2)]:
        table, (export,) = Table(spark, tmp_path / name).read(), tmp_path.glob(
            f"exports/{name}_*"
        )
        assert table.columns == schema.names and values(table) == list(
            range(1, n_members + 1)
        )
        assert_dataframes_equal(read_csv(spark, export, schema), table)


def test_deduplicating_dimensions_preserves_laptop_details(
    spark, awkward_tables, tmp_path
):
    star = Star.read(spark, awkward_tables)
    deduplicated = dimensions.deduplicate_dimensions(star, str(tmp_path))
    assert_dataframes_equal(deduplicated.detail(), star.detail())
    assert [values(members) for members in deduplicated.dimensions.values()] == [
        [2, 4]
    ] * 3
    assert_rows(Table(spark, tmp_path / "reports" / "retired_cpu_ids").read(), [(9, 2)])


def test_top_ten_filters_by_company_and_price_reports_are_sorted(spark, awkward_tables):
    unfiltered = prices.top_ten_per_company(spark, awkward_tables)
    assert_dataframes_equal(
        prices.top_ten_per_company(spark, awkward_tables, "Obrix"),
        unfiltered.filter("company = 'Obrix'"),
    )

    ranked = [
        (row.company, row.price_rank)
        for row in prices.price_rank_in_company(spark, awkward_tables).collect()
    ]
    assert ranked == sorted(ranked)
    _, expected_order = run_sql(
        awkward_tables,
        "SELECT company FROM stored_laptops GROUP BY 1 ORDER BY avg(price) DESC",
    )
    assert [
        row[:1] for row in prices.avg_price_by_company(spark, awkward_tables).collect()
    ] == expected_order
