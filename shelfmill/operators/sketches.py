"""Approximate statistics from mergeable sketches. Each takes one scan and shuffles only the sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.numbers import is_missing
from shelfmill.operators.reshaping import aggregate_per_column

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 10_000
# Table-wide sketches are merged in two stages, so that no single task merges a sketch from every input partition.
_MERGE_GROUPS = 256


def distinct_sketch(column: Column | str) -> Column:
    """Build a HyperLogLog sketch of the non-null values of an integer column."""
    return F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def distinct_estimate(sketches: Column | str) -> Column:
    """Merge a group's `distinct_sketch` results and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return column_name, n_values (exact) and approx_distinct for each column's non-missing values."""
    # Hash in a separate projection so it uses codegen; a sketch's arguments are evaluated in interpreted mode.
    hashes = (
        F.when(~is_missing(field), F.xxhash64(field.name)).alias(field.name)
        for field in df.schema
    )
    summaries = (
        F.struct(F.count(name).alias("n"), distinct_sketch(name).alias("sketch"))
        for name in df.columns
    )
    partial_df = (
        df.select(_merge_group(), *hashes)
        .groupBy("_merge_group")
        .agg(*(summary.alias(name) for summary, name in zip(summaries, df.columns)))
    )
    merge_exprs = {
        name: {
            "n_values": F.zeroifnull(F.sum(F.col(name)["n"])),
            "approx_distinct": distinct_estimate(F.col(name)["sketch"]),
        }
        for name in df.columns
    }
    return aggregate_per_column(partial_df, merge_exprs)


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return `column`, approx_rows and n_total for the column's heavy hitters.

    Reports every value in at least a `min_support` fraction of the n_total non-null rows, and none below half that.
    The sketch overcounts by at most 3.5 / max_tracked of all rows, here under a fifth of `min_support`.
    """
    max_tracked = math.ceil(20 / min_support)
    max_reported = math.ceil(2 / min_support)
    partial_df = (
        df.filter(F.isnotnull(column))
        .groupBy(_merge_group())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), F.lit(max_tracked)
            ).alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
        ).alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_k = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(max_reported))
    )
    estimates_df = merged_df.select(top_k.alias(column, "approx_rows"), "n_total")
    return estimates_df.filter(
        F.col("approx_rows") >= 0.75 * min_support * F.col("n_total")
    )


def percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return `by`, pct, n_values (exact) and approx_value, an observed value within about 0.01% of the target rank."""
    estimates = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    grouped_df = df.groupBy(*by).agg(
        F.count(value_col).alias("n_values"), estimates.alias("estimates")
    )
    exploded = F.inline(F.arrays_zip(F.lit(list(percents)), "estimates")).alias(
        "pct", "approx_value"
    )
    return grouped_df.select(*by, "n_values", exploded).select(
        *by, "pct", "n_values", "approx_value"
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
