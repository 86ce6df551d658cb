"""Test row numbering, ranking and order statistics against plain Python on groups that span partitions."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmill.operators import ordering, quantiles
from shelfmill.operators.neighbours import build_neighbour_lookup
from shelfmill.operators.ordering import SortedRows
from tests.support import as_dict, assert_rows, frame, get_partition_sizes

SCHEMA = "id long, team string, score long"


@pytest.fixture(scope="module")
def scores():
    """Return skewed rows: about two thirds share a team, a third share a score, and one team is null."""
    rng = random.Random(3)
    teams = ["hot"] * 12 + [None, "", "a", "z", "é", "😀"]
    return [
        (
            n,
            rng.choice(teams),
            rng.choice([7, rng.randrange(-40, 40), rng.randrange(9)]),
        )
        for n in range(400)
    ]


def get_sorted_team_scores(scores, team):
    return sorted((score, n) for n, row_team, score in scores if row_team == team)


def test_row_numbers_restart_in_each_group(spark, scores, at_any_size):
    numbered = ordering.with_row_number(
        frame(spark, SCHEMA, scores), ["score", "id"], "number", by=["team"]
    )
    expected = {
        n: get_sorted_team_scores(scores, team).index((score, n)) + 1
        for n, team, score in scores
    }
    assert as_dict(numbered, "id", "number") == expected


def test_large_group_is_split_across_partitions(spark, as_if_large):
    skewed_df = spark.range(20_000).withColumn("team", F.lit("hot"))
    numbered = ordering.with_row_number(skewed_df, ["id"], "number", by=["team"])
    assert numbered.filter(F.col("number") != F.col("id") + 1).isEmpty()
    assert (
        max(get_partition_sizes(SortedRows.of(skewed_df, ["team", "id"]).rows)) < 7_000
    )


def test_running_aggregates_over_preceding_and_following_rows(
    spark, scores, at_any_size
):
    running = SortedRows.of(frame(spark, SCHEMA, scores), ["team", "id"]).with_running(
        ["team"],
        before=ordering.sum_before("score"),
        after=ordering.sum_after("score"),
        greatest=ordering.max_before("score"),
        least=ordering.min_after("score"),
    )
    expected = []
    for n, team, score in scores:
        preceding = [
            other for other, m in get_sorted_team_scores(scores, team) if m < n
        ]
        following = [
            other for other, m in get_sorted_team_scores(scores, team) if m > n
        ]
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append((n, team, score, sum(preceding), sum(following), *extremes))
    assert_rows(running.rows, expected)


def test_ties_share_a_rank_and_leave_a_gap(spark, scores, at_any_size):
    ranks = ordering.build_rank_lookup(
        frame(spark, SCHEMA, scores), "score", "rank", by=["team"]
    ).rows
    expected = {
        (
            team,
            score,
            1 + sum(other > score for other, _ in get_sorted_team_scores(scores, team)),
        )
        for _, team, score in scores
    }
    assert_rows(ranks, expected)


def test_latest_per_key_treats_null_as_oldest_version(spark):
    df = frame(
        spark,
        "key long, version long",
        [(1, None), (1, -5), (2, None), (None, 1), (None, 2), (None, 2)],
    )
    assert_rows(
        ordering.latest_per_key(df, ["key"], ["version"]),
        [(1, -5), (2, None), (None, 2)],
    )


def test_neighbour_lookup_handles_exact_in_between_and_out_of_range_probes(
    spark, at_any_size
):
    keys = [-3, 0, 10, 11, 2**62]
    probes = [None, -(2**63), -3, -1, 10, 10, 12, 13, 2**63 - 1]
    keys_df = frame(spark, "key long", zip(keys))
    probes_df = frame(spark, "amount long", zip(probes))
    actual = build_neighbour_lookup(keys_df, "key", probes_df).rows.select(
        "probe", "below.key", "at.key", "above.key"
    )
    expected = [
        (
            probe,
            max((key for key in keys if key < probe), default=None),
            probe if probe in keys else None,
            min((key for key in keys if key > probe), default=None),
        )
        for probe in set(probes) - {None}
    ]
    assert_rows(actual, expected)


@pytest.mark.parametrize(
    ("n", "expected"),
    [(0, None), (1, -(2**63)), (3, 5), (4, 5), (5, 2**63 - 1), (6, None)],
)
def test_nth_smallest_over_full_int64_range(spark, n, expected):
    df = frame(spark, "value long", zip([5, 2**63 - 1, None, 4, -(2**63), 5]))
    assert quantiles.nth_smallest(df, "value", n) == expected


def test_exact_medians_from_a_histogram(spark, scores, at_any_size):
    counts = frame(spark, SCHEMA, scores).groupBy("team", "score").count()
    flagged = quantiles.flag_median_rows(counts, ["team"], "score", "count")
    medians = flagged.groupBy("team").agg(quantiles.median("score").alias("median"))
    expected = {
        team: statistics.median(
            score for score, _ in get_sorted_team_scores(scores, team)
        )
        for _, team, _ in scores
    }
    assert as_dict(medians, "team", "median") == expected


def trim_outliers(prices, mad_multiplier):
    remaining, n_passes = sorted(prices), 0
    while True:
        median = statistics.median_low(remaining)
        mad = statistics.median_low(abs(price - median) for price in remaining)
        inliers = [
            price for price in remaining if abs(price - median) <= mad_multiplier * mad
        ]
        if mad == 0 or inliers == remaining:
            return (
                len(remaining),
                len(prices) - len(remaining),
                remaining[0],
                median,
                remaining[-1],
                n_passes,
            )
        remaining, n_passes = inliers, n_passes + 1


@pytest.mark.parametrize("block_size", [1_000, 4])
def test_trim_outliers_matches_python_reference(spark, block_size):
    groups = {
        "tail": [10.0, 11.0, 12.0, 13.0, 14.0, 24.0, 400.0, 9_000.0, 1e12],
        "flat": [5.0] * 6 + [1.0, 2.0, 3.0, 900.0],
        "pair": [1.0, 100.0],
        "alone": [3.0],
    }
    df = frame(
        spark,
        "team string, price double",
        [(team, p) for team, prices in groups.items() for p in prices],
    )
    trimmed = quantiles.trim_outliers(df, "team", "price", 4, block_size)
    expected = [(team, *trim_outliers(prices, 4)) for team, prices in groups.items()]
    assert Counter(row[-1] for row in expected) == {0: 3, 2: 1}
    assert_rows(trimmed, expected)


def test_trim_outliers_is_exact_when_most_blocks_are_not_expanded(spark):
    rng = random.Random(0)
    groups = {
        team: [float(round(rng.lognormvariate(4, team / 5))) for _ in range(900)]
        for team in range(12)
    }
    df = frame(
        spark,
        "team long, price double",
        [(team, p) for team, prices in groups.items() for p in prices],
    )
    trimmed = quantiles.trim_outliers(df, "team", "price", 3, block_size=5)
    assert_rows(
        trimmed, [(team, *trim_outliers(prices, 3)) for team, prices in groups.items()]
    )
