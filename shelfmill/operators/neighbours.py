"""Bulk as-of lookups: find the exact, preceding and following rows for each probe value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.joins import Lookup
from shelfmill.operators.ordering import SortedRows, max_before, min_after


def build_neighbour_lookup(df: DataFrame, key_col: str, probes: DataFrame) -> Lookup:
    """Return `probe`, `below`, `at` and `above` for each distinct value in the single column of `probes`.

    The last three are structs holding the rows with the nearest smaller, the equal and the nearest greater
    `key_col`, or null if there is no such row. `df` must have one row per key.

    Probes and keys are sorted together, then rows are forward- and backward-filled onto the adjacent probes.
    This costs a single sort, however sparse or clustered the values are.
    """
    value_cols = [name for name in df.columns if name != key_col]
    probe_keys = (
        probes.toDF(key_col)
        .filter(F.isnotnull(key_col))
        .withColumn("_asked", F.lit(True))
    )
    combined = df.withColumn("_present", F.lit(True)).unionByName(
        probe_keys, allowMissingColumns=True
    )
    points = combined.groupBy(key_col).agg(
        *(F.max(name).alias(name) for name in [*value_cols, "_present", "_asked"])
    )

    # The key is the struct's first field, so the maximum struct before a point is the nearest preceding row.
    exact_match = F.when(F.col("_present"), F.struct(key_col, *value_cols)).alias("at")
    sorted_points = SortedRows.of(
        points.select(F.col(key_col).alias("probe"), exact_match, "_asked"), ["probe"]
    )
    neighbours = sorted_points.with_running(
        [], below=max_before("at"), above=min_after("at")
    ).rows
    return Lookup.of(
        neighbours.filter("_asked").select("probe", "below", "at", "above")
    )
