"""Tests for size-aware lookups, salted joins, range joins and pair sums, checked against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfmill.operators import pair_sums
from shelfmill.operators.intervals import range_join, summarise_ranges
from shelfmill.operators.joins import Lookup, join_lookups, salted_join, star_join
from shelfmill.operators.pair_sums import PairSums
from tests.support import (
    assert_rows,
    assert_dataframes_equal,
    frame,
    get_physical_plan,
    get_partition_sizes,
    settings,
)

EXTREMES = [-(2**63), -(2**63) + 1, -1, 0, 2**62, 2**63 - 1]


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (5_000, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, text_length, is_broadcast
):
    lookup_df = spark.range(100).withColumn(
        "texts", F.array(F.repeat(F.lit("x"), text_length))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        lookup = Lookup.of(lookup_df)
        joined_df = lookup.join(spark.range(200), ["id"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert (lookup.n_rows, joined_df.count()) == (100, 200)
        assert lookup.prefilter(spark.range(200), ["id"]).count() == 100


def test_large_lookup_prefilter_drops_most_unmatched_rows_without_shuffle(
    spark, as_if_large
):
    lookup = Lookup.of(spark.range(0, 100_000, 10))
    df = spark.range(100_000, numPartitions=5).withColumn(
        "task", F.spark_partition_id()
    )
    filtered_df = lookup.prefilter(df, ["id"])
    assert filtered_df.columns == df.columns
    assert filtered_df.filter("id % 10 = 0").count() == 10_000
    assert filtered_df.filter("id % 10 != 0").count() < 200
    assert filtered_df.filter(F.col("task") != F.spark_partition_id()).isEmpty()


def test_saturated_prefilter_has_more_false_positives_but_no_false_negatives(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("shelfmill.operators.joins._MAX_BLOCKS", 8)
    filtered_df = Lookup.of(spark.range(1_000)).prefilter(spark.range(3_000), ["id"])
    assert filtered_df.filter("id < 1000").count() == 1_000
    assert 200 < filtered_df.filter("id >= 1000").count() < 1_000


def test_prefilter_matches_left_semi_join(spark, at_any_size):
    nan, join_keys = float("nan"), ["key", "size"]
    lookup_df = frame(
        spark,
        "key long, size double",
        [(-1, 0.0), (2, nan), (2, nan), (None, 1.0), (3, None)],
    )
    df = frame(
        spark,
        "key int, size double",
        [(-1, -0.0), (-1, -0.0), (2, nan), (2, 1.0), (None, 1.0), (3, None)],
    )
    assert_dataframes_equal(
        Lookup.of(lookup_df).prefilter(df, join_keys),
        df.join(lookup_df, join_keys, "left_semi"),
    )


@pytest.fixture
def mostly_one_key(spark):
    """Return a skewed DataFrame in which half of the rows are identical and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 11 != 0, F.col("id") % 301)
    return spark.range(8_000, numPartitions=8).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, mostly_one_key, as_if_large, how):
    lookup_df = frame(
        spark,
        "key long, label string",
        [(7, "hot"), (7, "twice"), (9, "cold"), (None, "null")],
    )
    joined_df = salted_join(mostly_one_key, lookup_df, ["key"], how, rows_per_salt=200)
    assert_dataframes_equal(joined_df, mostly_one_key.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "key", ["CAST(key AS int)", "struct(key)"], ids=["narrower_type", "nested"]
)
def test_salted_join_matches_plain_join_for_narrower_and_nested_keys(
    spark, mostly_one_key, as_if_large, key
):
    df = mostly_one_key.selectExpr(f"{key} AS key")
    lookup_df = frame(
        spark, "key long, label string", [(7, "hot"), (9, "cold"), (None, "null")]
    )
    if key.startswith("struct"):
        lookup_df = lookup_df.withColumn("key", F.expr(key))
    assert_dataframes_equal(
        salted_join(df, lookup_df, ["key"], rows_per_salt=200),
        df.join(lookup_df, "key", "left"),
    )


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, mostly_one_key, as_if_large
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = salted_join(
            mostly_one_key, spark.range(400).toDF("key"), ["key"], rows_per_salt=200
        )
        assert max(get_partition_sizes(joined_df.filter("key = 7"))) <= 1_500


@pytest.fixture
def skewed_star(spark):
    """Return skewed facts (half share one CPU, a third one GPU) and dimensions with missing keys and one duplicate."""
    facts = spark.range(6_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, 7, id % 301) AS cpu",
        "if(id % 3 = 0, 9, nullif(id % 211, 5)) AS gpu",
        "id % 199 AS screen",
    )
    ids_df = spark.range(190).union(spark.range(11, 12))
    return facts, {
        key: ids_df.selectExpr(f"id AS {key}", f"-id AS {key}_part")
        for key in ("cpu", "gpu", "screen")
    }


def join_as_lookups(facts, dimensions, how="inner"):
    return join_lookups(
        facts,
        {key: Lookup.of(dimension_df) for key, dimension_df in dimensions.items()},
        how,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_star_join_matches_plain_joins(skewed_star, at_any_size, how):
    expected_df, dimensions = skewed_star
    for key, dimension_df in dimensions.items():
        expected_df = expected_df.join(dimension_df, key, how)
    assert_dataframes_equal(
        star_join(*skewed_star, how, rows_per_salt=200), expected_df
    )
    assert_dataframes_equal(join_as_lookups(*skewed_star, how), expected_df)


def test_star_join_salts_hot_key_of_later_dimension(spark, skewed_star, as_if_large):
    facts, dimensions = skewed_star
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = star_join(
            facts,
            {key: dimensions[key] for key in ("gpu", "cpu")},
            "left",
            rows_per_salt=200,
        )
        assert max(get_partition_sizes(joined_df.filter("cpu = 7"))) <= 1_500


@pytest.mark.parametrize(("broadcast_limit", "n_passes"), [("10m", 0), ("-1", 1)])
@pytest.mark.parametrize("join", [star_join, join_as_lookups])
def test_hot_key_detection_scans_facts_at_most_once(
    spark, skewed_star, join, broadcast_limit, n_passes
):
    facts, dimensions = skewed_star
    n_read = spark.sparkContext.accumulator(0)
    instrumented_df = facts.mapInArrow(
        lambda batches: (n_read.add(len(batch)) or batch for batch in batches),
        facts.schema,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        join(instrumented_df, dimensions)
    assert n_read.value == n_passes * 6_000


def random_ranges(rng, candidates):
    bounds = [None, *candidates]
    return list({(rng.choice(bounds), rng.choice(bounds)) for _ in range(120)})


@pytest.mark.parametrize(
    "candidates", [range(-70, 70), EXTREMES, [5]], ids=["dense", "extreme", "single"]
)
def test_range_join(spark, candidates, at_any_size):
    rng = random.Random(1)
    points = [None, *rng.choices(candidates, k=40)]
    ranges = random_ranges(rng, candidates)
    joined_df = range_join(
        frame(spark, "value long", zip(points)),
        "value",
        frame(spark, "low long, high long", ranges),
        "low",
        "high",
    )
    expected = [
        (value, low, high)
        for value in points
        for low, high in ranges
        if value is not None
        and (low is None or low <= value)
        and (high is None or value <= high)
    ]
    assert_rows(joined_df, expected)


def test_range_summaries(spark, at_any_size):
    rng = random.Random(2)
    points = [
        (rng.choice([None, *"aaaabcdef"]), rng.choice([12, rng.randrange(-60, 60)]))
        for _ in range(150)
    ]
    ranges = random_ranges(rng, range(-70, 70))
    points_df = frame(spark, "kind string, value long", points)
    ranges_df = frame(spark, "low long, high long", ranges)

    expected = []
    for low, high in ranges:
        if None not in (low, high) and (
            in_range := [point for point in points if low <= point[1] <= high]
        ):
            kinds = {kind for kind, _ in in_range} - {None}
            matches = [value for _, value in in_range]
            expected.append(
                (
                    low,
                    high,
                    len(matches),
                    len(kinds),
                    min(matches),
                    max(matches),
                    sum(matches) / len(matches),
                )
            )
    assert_rows(
        summarise_ranges(points_df, "value", "kind", ranges_df, "low", "high"), expected
    )


@pytest.mark.parametrize("block_size", [1, 7, 4096])
def test_pair_sums(spark, block_size):
    rng = random.Random(4)
    items = [
        *rng.choices(range(-30, 60), k=45),
        8,
        8,
        8,
        10**15,
        -(10**15),
        2**63 - 1,
        -(2**63),
    ]
    mins_by_sum = defaultdict(list)
    for left, right in combinations(items, 2):
        mins_by_sum[left + right].append(min(left, right))
    targets = [None, 2 * 10**15, 10**15 + 8, *EXTREMES, *range(-70, 130)]

    histogram_df = frame(spark, "value long", zip(items)).groupBy("value").count()
    result_df = PairSums(histogram_df, block_size).reaching(
        frame(spark, "amount long", zip(targets))
    )
    assert_rows(
        result_df,
        [
            (target, len(mins_by_sum[target]), min(mins_by_sum[target]))
            for target in set(targets)
            if mins_by_sum[target]
        ],
    )


def test_sparse_values_are_matched_in_few_tiles(spark, monkeypatch):
    n_tiles = spark.sparkContext.accumulator(0)
    original_match_tile = pair_sums._match_tile
    monkeypatch.setattr(
        pair_sums,
        "_match_tile",
        lambda tile: n_tiles.add(1) or original_match_tile(tile),
    )
    sparse_df = spark.range(10_000).selectExpr("id * 1000003 AS value", "1 AS n")
    result_df = PairSums(sparse_df).reaching(sparse_df.select("value"))
    assert_rows(result_df, [(n * 1_000_003, (n + 1) // 2, 0) for n in range(1, 10_000)])
    assert n_tiles.value < 100


def test_pairs_are_counted_without_enumeration(spark):
    histogram_df = frame(spark, "value long, n long", [(799, 3_000_000_000), (1, 2)])
    result_df = PairSums(histogram_df).reaching(
        frame(spark, "amount long", [(1598,), (800,)])
    )
    assert_rows(
        result_df,
        [(1598, 3_000_000_000 * 2_999_999_999 // 2, 799), (800, 6_000_000_000, 1)],
    )
