"""Deterministic sampling and row offsets."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.randomness import KeyedRandom
from shelfmill.operators.ordering import with_row_number
from shelfmill.operators.quantiles import nth_smallest
from shelfmill.runtime import materialize_with_count


def sample_fraction(
    df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample each row with probability `fraction`, based only on its unique key and the seed."""
    return df.filter(KeyedRandom(seed, key_cols).chance("sample", fraction))


def sample_n_rows(
    df: DataFrame, key_cols: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample `n` rows uniformly without replacement, or return all rows if there are fewer.

    Keeps the rows with the lowest random draws. A prefilter leaves slightly more than `n` candidates (Meng, ICML 2013),
    so the full table is never sorted. If too few remain, the cutoff is doubled and the filter is retried.
    """
    n_rows = df.count()
    if n_rows <= n:
        return df
    draws_df = df.withColumn("_draw", KeyedRandom(seed, key_cols).uniform("sample"))
    cutoff = (n + 5 * math.sqrt(n) + 10) / n_rows
    n_candidates = -1
    while n_candidates < n:
        candidates_df, n_candidates = materialize_with_count(
            draws_df.filter(F.col("_draw") < cutoff)
        )
        cutoff *= 2
    return (
        with_row_number(candidates_df, ["_draw", *key_cols], "_place")
        .filter(F.col("_place") <= n)
        .select(df.columns)
    )


def skip_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Skip the first `n` rows as ordered by `order_col`, a unique integer column that may have gaps.

    The result is a plain filter on the source, so the rows are neither sorted nor shuffled.
    """
    if n <= 0:
        return df
    last_skipped = nth_smallest(df, order_col, n)
    return (
        df.limit(0)
        if last_skipped is None
        else df.filter(F.col(order_col) > last_skipped)
    )
