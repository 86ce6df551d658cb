"""Tests that sketches and samples stay within their error bounds and are independent of partitioning."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmill import schemas
from shelfmill.operators import sampling, sketches
from shelfmill.plans import profiling, topics
from tests.support import assert_rows, frame, get_physical_plan, read_table_rows, values

parametrize_tables = pytest.mark.parametrize(
    "tables", ["sample_tables", "awkward_tables", "empty_tables"]
)


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(tables)


def is_finite(value):
    return value is not None and math.isfinite(value)


@parametrize_tables
def test_approx_distinct_counts(spark, data_dir):
    feed = read_table_rows(data_dir, "laptop_feed")
    estimates = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert [estimate.column_name for estimate in estimates] == schemas.LISTING.names
    for name, n_values, approx_distinct in estimates:
        non_missing = [
            row[name]
            for row in feed
            if row[name] is not None and row[name] == row[name]
        ]
        assert n_values == len(non_missing)
        assert approx_distinct == pytest.approx(len(set(non_missing)), rel=0.03, abs=1)


@parametrize_tables
def test_approx_frequent_products(spark, data_dir):
    counts = Counter(
        row["product"]
        for row in read_table_rows(data_dir, "laptop_feed")
        if row["product"] is not None
    )
    estimates = profiling.approx_frequent_products(spark, data_dir).collect()
    assert {
        product for product, n in counts.items() if n >= 0.002 * counts.total()
    } <= {r.product for r in estimates}
    for product, approx_rows, n_total in estimates:
        assert n_total == counts.total() and counts[product] >= 0.001 * n_total
        assert abs(approx_rows - counts[product]) <= 0.001 * n_total


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    value = (
        F.when(bucket < 3, "common")
        .when(bucket < 333, "flood")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(300_000, numPartitions=12).select(value.alias("value"))
    approx_counts = {
        row.value: row.approx_rows
        for row in sketches.frequent_values(df, "value", 0.002).collect()
    }
    assert approx_counts == pytest.approx({"common": 900, "flood": 99_000}, abs=300)


@parametrize_tables
def test_approx_price_quantiles(spark, data_dir):
    prices = defaultdict(list)
    for row in read_table_rows(data_dir, "laptop_feed"):
        if row["type_name"] is not None and is_finite(row["price_euros"]):
            prices[row["type_name"]].append(row["price_euros"])
    estimates = profiling.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(prices)
    for type_name, pct, n, estimate in estimates:
        assert n == len(prices[type_name]) and estimate in prices[type_name]
        assert (
            sum(price < estimate for price in prices[type_name])
            <= (pct / 100 + 0.001) * n + 1
        )
        assert (
            sum(price <= estimate for price in prices[type_name])
            >= (pct / 100 - 0.001) * n - 1
        )


@parametrize_tables
def test_approx_tag_askers(spark, data_dir):
    posts = sorted(
        read_table_rows(data_dir, "posts"), key=lambda post: post["fetched_at"]
    )
    owners = defaultdict(list)
    for post in {post["post_id"]: post for post in posts}.values():
        for tag in (
            set(post["tags"] or ()) - {None} if post["post_type"] == "question" else ()
        ):
            for period in (str(post["created_at"].year), "all"):
                owners[tag, period].append(post["owner_id"])
    estimates = topics.approx_tag_askers(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(owners)
    for tag, period, n_questions, approx_askers in estimates:
        askers = set(owners[tag, period]) - {None}
        assert n_questions == len(owners[tag, period])
        assert approx_askers == pytest.approx(len(askers), rel=0.03)


def test_fixed_size_sample_is_exact_uniform_and_deterministic(spark):
    df = spark.range(0, 150_000, 3)
    sample = values(sampling.sample_n_rows(df, ["id"], 2_000, seed=1))
    assert len(set(sample)) == len(sample) == 2_000
    assert all(
        abs(n - 200) < 60 for n in Counter(value // 15_000 for value in sample).values()
    )
    assert (
        values(sampling.sample_n_rows(df.repartition(3), ["id"], 2_000, seed=1))
        == sample
    )
    assert (
        len(
            set(values(sampling.sample_n_rows(df, ["id"], 2_000, seed=2))) & set(sample)
        )
        < 150
    )


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (4, 4), (5, 5), (6, 5)])
def test_fixed_size_sample_is_capped_at_row_count(spark, size, expected):
    assert (
        sampling.sample_n_rows(spark.range(5), ["id"], size, seed=1).count() == expected
    )


def test_feed_samples_contain_unmodified_rows(spark, sample_tables):
    feed = {row["row_no"]: row for row in read_table_rows(sample_tables, "laptop_feed")}
    for job, size, tolerance in [
        (profiling.sample_fixed_size, 10_000, 0),
        (profiling.sample_tenth, 1_600, 190),
    ]:
        sample_df = job(spark, sample_tables)
        sampled_row_nos = set(values(sample_df))
        assert abs(len(sampled_row_nos) - size) <= tolerance
        assert_rows(
            sample_df,
            [
                [feed[row_no][name] for name in schemas.NUMBERED_LISTING.names]
                for row_no in sampled_row_nos
            ],
        )


def test_skip_rows_does_not_sort_or_shuffle(spark):
    remaining_df = sampling.skip_rows(
        frame(spark, "position long", zip([40, -7, 2**50, 3])), "position", 2
    )
    assert values(remaining_df) == [40, 2**50]
    assert "Exchange" not in get_physical_plan(
        remaining_df
    ) and "Sort" not in get_physical_plan(remaining_df)
