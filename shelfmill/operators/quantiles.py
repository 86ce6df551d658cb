"""Exact order statistics: the n-th smallest value, grouped medians, and median absolute deviation (MAD) trimming."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shelfmill import schemas
from shelfmill.operators.ordering import (
    SortedRows,
    with_row_number,
    sum_after,
    sum_before,
)
from shelfmill.runtime import materialize, materialize_measured

_BUCKET_BITS = 12
_TRIM_STATS_SCHEMA = schemas.columns(
    n_kept=schemas.LONG,
    n_removed=schemas.LONG,
    low=schemas.DOUBLE,
    median=schemas.DOUBLE,
    high=schemas.DOUBLE,
    n_passes=IntegerType(),
    wanted=ArrayType(schemas.LONG),
)


def nth_smallest(df: DataFrame, column: str, n: int) -> int | None:
    """Return the n-th smallest value (1-based) of an integer column, or None if `n` is out of range.

    The data is never sorted. Each pass counts the values in about 4,096 buckets and narrows the range to the bucket
    containing the result, so six scans of the column suffice for any 64-bit range.
    """
    low, high, n_values = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if not 1 <= n <= n_values:
        return None
    while low < high:
        shift = max((high - low).bit_length() - _BUCKET_BITS, 0)
        buckets_df = (
            df.filter(F.col(column).between(low, high))
            .groupBy(F.shiftright(column, shift))
            .count()
        )
        for bucket, size in sorted(buckets_df.collect()):
            if n <= size:
                low = max(low, bucket << shift)
                high = min(high, ((bucket + 1) << shift) - 1)
                break
            n -= size
    return low


def flag_median_rows(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Add an is_middle flag to a histogram, marking the rows that hold each group's one or two middle values.

    The `weight` column holds each value's frequency. Together with `median` this gives exact medians without
    collecting a group's values into one buffer, as Spark's `percentile` does.
    """
    sums = SortedRows.of(df, [*by, value_col]).with_running(
        by, _below=sum_before(weight), _above=sum_after(weight)
    )
    is_middle = F.abs(F.col("_below") - F.col("_above")) <= F.col(weight)
    return sums.rows.select(*df.columns, is_middle.alias("is_middle"))


def lower_median(value_col: str) -> Column:
    """Aggregate the output of `flag_median_rows` to the lower median."""
    return F.min(F.when(F.col("is_middle"), F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate the output of `flag_median_rows` to the median, averaging the two middle values for an even count."""
    return (
        lower_median(value_col) / 2
        + F.max(F.when(F.col("is_middle"), F.col(value_col))) / 2
    )


def trim_outliers(
    df: DataFrame, by: str, value_col: str, threshold: float, block_size: int = 2**15
) -> DataFrame:
    """Iteratively remove values more than `threshold` median absolute deviations (MADs) from their group's median.

    All medians are lower medians. A group converges once its MAD is 0 or no outliers remain.
    Returns `by`, n_kept, n_removed, the low, median and high of the remaining values, and n_passes, the number of
    passes that removed values. `by` must be non-null, and `value_col` must be finite.

    The histogram is sorted once and split into blocks of `block_size` values. One task runs all passes for a group,
    with most blocks collapsed to their min, max and total weight. This is exact as long as no median or cutoff falls
    inside a collapsed block. The few blocks where one does are expanded, and the task is rerun.
    """
    counts_df = df.groupBy(by, F.col(value_col).cast("double").alias("value")).agg(
        F.count("*").alias("n")
    )
    blocks_df = materialize(
        with_row_number(counts_df, ["value"], "place", [by])
        .groupBy(by, F.expr(f"(place - 1) div {block_size} AS block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("value", "n"))).alias("entries"),
            F.sum("n").alias("weight"),
        )
    )
    bounds = F.array(
        F.struct(
            F.array_min("entries.value").alias("value"), F.col("weight").alias("n")
        ),
        F.struct(F.array_max("entries.value").alias("value"), F.lit(0).alias("n")),
    )
    schema = schemas.joined(counts_df.select(by).schema, _TRIM_STATS_SCHEMA)
    expanded_df = blocks_df.filter(F.col("block") == 0).select(by, "block")
    while True:
        is_expanded = F.isnotnull("opened") | (F.size("entries") == 1)
        summary_df = blocks_df.join(
            expanded_df.withColumn("opened", F.lit(True)), [by, "block"], "left"
        ).select(
            by,
            "block",
            is_expanded.alias("is_open"),
            F.inline(F.when(is_expanded, F.col("entries")).otherwise(bounds)),
        )
        stats_df, metrics = materialize_measured(
            summary_df.groupBy(by).applyInArrow(
                lambda group: _trim_group(group, by, threshold), schema
            ),
            n_wanted=F.sum(F.size("wanted")),
        )
        if not metrics["n_wanted"]:
            return stats_df.drop("wanted")
        expanded_df = expanded_df.union(stats_df.select(by, F.explode("wanted")))


def _weighted_lower_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values, kind="stable")
    cumulative_weights = np.cumsum(weights[order])
    return float(
        values[
            order[
                np.searchsorted(cumulative_weights, (cumulative_weights[-1] + 1) // 2)
            ]
        ]
    )


def _trim_group(summary: pa.Table, by: str, threshold: float) -> pa.Table:
    """Return one group's trimming statistics and the collapsed blocks that must be expanded to make them exact."""
    summary = summary.sort_by("value")
    values, weights, blocks = (
        summary[name].to_numpy() for name in ("value", "n", "block")
    )
    collapsed = np.flatnonzero(~summary["is_open"].to_numpy()).reshape(-1, 2)
    is_inlier = np.ones(len(values), bool)
    should_expand = np.zeros(len(collapsed), bool)
    for n_passes in count():
        centre = _weighted_lower_median(values[is_inlier], weights[is_inlier])
        distances = np.abs(values - centre)
        mad = _weighted_lower_median(distances[is_inlier], weights[is_inlier])
        for series, cutoff in (
            (values, centre),
            (distances, mad),
            (distances, threshold * mad),
        ):
            should_expand |= (series[collapsed].min(axis=1) <= cutoff) & (
                cutoff <= series[collapsed].max(axis=1)
            )
        is_outlier = is_inlier & (distances > threshold * mad)
        if mad == 0 or not is_outlier.any():
            break
        is_inlier &= ~is_outlier
    n_kept, (low, high) = weights[is_inlier].sum(), values[is_inlier][[0, -1]]
    stats = [
        n_kept,
        weights.sum() - n_kept,
        low,
        centre,
        high,
        np.int32(n_passes),
        blocks[collapsed[should_expand, 0]],
    ]
    return pa.table(
        [summary[by][:1], *([stat] for stat in stats)],
        names=[by, *_TRIM_STATS_SCHEMA.names],
    )
