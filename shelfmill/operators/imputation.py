"""Imputation of missing values with the group mode."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.logic import any_of, first_matching_label
from shelfmill.operators.joins import Lookup
from shelfmill.runtime import run_concurrently, materialize


def impute_group_mode(
    df: DataFrame,
    reference_df: DataFrame,
    columns: Sequence[str],
    groups: Sequence[str],
) -> DataFrame:
    """Replace nulls in `columns`, which must share a type, with the mode of the same group in `reference_df`.

    The `groups` columns are tried in order, and ties go to the smallest value. A new column, `filled`, lists each
    imputed column and the group that supplied its value, e.g. 'ram:product'. Rows without nulls skip the joins.
    """
    values = reference_df.unpivot(
        list(groups), list(columns), "_column", "_value"
    ).filter(F.isnotnull("_value"))
    counts = materialize(
        values.groupBy(values.columns).agg(F.count("*").alias("_n_rows"))
    )
    lookups = run_concurrently(
        df.sparkSession,
        *(partial(_compute_group_modes, counts, group, columns) for group in groups),
    )

    has_nulls = any_of(F.isnull(name) for name in columns)
    incomplete = df.filter(has_nulls)
    for group, modes in zip(groups, lookups):
        incomplete = modes.join(incomplete, [group])

    replacements, source_labels = {}, []
    for name in columns:
        candidates = {
            f"{name}:{group}": F.col(f"_usual_{group}")[name] for group in groups
        }
        replacements[name] = F.coalesce(name, *candidates.values())
        source_labels.append(
            F.when(
                F.isnull(name),
                first_matching_label(
                    {label: mode.isNotNull() for label, mode in candidates.items()}
                ),
            )
        )
    imputed = incomplete.withColumns(
        {**replacements, "filled": F.concat_ws(",", *source_labels)}
    )
    return (
        df.filter(~has_nulls)
        .withColumn("filled", F.lit(""))
        .union(imputed.select(*df.columns, "filled"))
    )


def _compute_group_modes(
    counts: DataFrame, group: str, columns: Sequence[str]
) -> Lookup:
    """Compute each column's mode per group. Unlike Spark's `mode`, this never holds a group's values in one buffer."""
    value_counts = counts.groupBy(group, "_column", "_value").agg(
        F.sum("_n_rows").alias("_n_rows")
    )
    sort_key = F.struct(-F.col("_n_rows"), "_value")
    mode_exprs = (
        F.min(F.when(F.col("_column") == name, sort_key))["_value"].alias(name)
        for name in columns
    )
    return Lookup.of(
        value_counts.groupBy(group).agg(F.struct(*mode_exprs).alias(f"_usual_{group}"))
    )
