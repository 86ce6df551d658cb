"""Exact column profiling and data quality metrics."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.logic import all_of
from shelfmill.functions.numbers import is_finite, is_missing
from shelfmill.operators.ordering import with_row_number
from shelfmill.operators.reshaping import aggregate_per_column, to_long_format


class Step(NamedTuple):
    """A view of a table at one pipeline step, allowing several steps to be profiled in a single pass.

    It includes the rows where all boolean columns in `flags` are true. Its metric names end in `suffix`.
    `stand_ins` maps each column that had different values at this step to the column holding those values.
    """

    suffix: str = ""
    flags: Sequence[str] = ()
    stand_ins: Mapping[str, str] = {}

    def count_rows(self, *conditions: Column) -> Column:
        """Count the rows at this step that meet all conditions."""
        return F.count_if(all_of([*map(F.col, self.flags), *conditions]))


DEFAULT_STEPS = (Step(),)


def column_types(df: DataFrame) -> DataFrame:
    """Return column_name and column_type from the schema, without scanning the data."""
    types = {
        field.name: {"column_type": F.lit(field.dataType.simpleString())}
        for field in df.schema
    }
    return to_long_format(
        df.sparkSession.range(1, numPartitions=1), "column_name", types
    )


def missing_counts(df: DataFrame, steps: Sequence[Step] = DEFAULT_STEPS) -> DataFrame:
    """Return column_name, n_rows and n_missing (null or NaN) for every column, without shuffling the input rows."""
    override_cols = [name for step in steps for name in step.stand_ins.values()]
    counts = {
        name: {} for name in df.drop(*_get_flag_columns(steps), *override_cols).columns
    }
    for step in steps:
        for name, metrics in counts.items():
            missing = is_missing(df.schema[step.stand_ins.get(name, name)])
            metrics |= {
                f"n_rows{step.suffix}": step.count_rows(),
                f"n_missing{step.suffix}": step.count_rows(missing),
            }
    return aggregate_per_column(df, counts)


def profile(df: DataFrame, steps: Sequence[Step] = DEFAULT_STEPS) -> DataFrame:
    """Return each column's type, n_rows, n_missing, n_distinct, n_repeated_values and has_duplicates.

    n_distinct excludes missing values; n_repeated_values counts null as one value and NaN as another. All
    columns and steps share one scan and one aggregation, so steps may differ only in which rows they include.
    Values keep their types by being unpivoted into one slot column per data type.
    """
    if any(name in step.stand_ins for step in steps for name in df.columns):
        raise ValueError("A profiled column must have the same values at every step.")
    data_df = df.drop(*_get_flag_columns(steps))
    data_types = dict.fromkeys(field.dataType for field in data_df.schema)
    slots = {f"slot_{index}": data_type for index, data_type in enumerate(data_types)}
    slot_exprs = {
        field.name: {
            slot: (
                F.col(field.name)
                if data_type == field.dataType
                else F.lit(None).cast(data_type)
            )
            for slot, data_type in slots.items()
        }
        for field in data_df.schema
    }
    long_df = to_long_format(df, "column_name", slot_exprs, _get_flag_columns(steps))
    counts_df = long_df.groupBy("column_name", *slots).agg(
        *(step.count_rows().alias(f"n{step.suffix}") for step in steps)
    )
    missing = all_of(is_missing(counts_df.schema[slot]) for slot in slots)
    metrics, duplicate_flags = [], {}
    for step in steps:
        n = F.col(f"n{step.suffix}")
        metrics += [
            F.sum(n).alias(f"n_rows{step.suffix}"),
            F.sum(F.when(missing, n)).alias(f"n_missing{step.suffix}"),
            F.count_if(~missing & (n > 0)).alias(f"n_distinct{step.suffix}"),
            F.count_if(n > 1).alias(f"n_repeated_values{step.suffix}"),
        ]
        duplicate_flags[f"has_duplicates{step.suffix}"] = (
            F.col(f"n_repeated_values{step.suffix}") > 0
        )
    metrics_df = counts_df.groupBy("column_name").agg(*metrics)
    return (
        column_types(data_df)
        .join(metrics_df, "column_name", "left")
        .fillna(0)
        .withColumns(duplicate_flags)
    )


def quality_report(
    df: DataFrame, unique_cols: Sequence[str], steps: Sequence[Step] = DEFAULT_STEPS
) -> DataFrame:
    """Return `missing_counts` plus n_repeated_values, which is null for columns not in `unique_cols`."""
    profile_df = profile(df.select(*unique_cols, *_get_flag_columns(steps)), steps)
    duplicate_counts_df = profile_df.select(
        "column_name", *(f"n_repeated_values{step.suffix}" for step in steps)
    )
    return missing_counts(df, steps).join(duplicate_counts_df, "column_name", "left")


def _get_flag_columns(steps: Sequence[Step]) -> list[str]:
    return sorted({flag for step in steps for flag in step.flags})


def has_duplicates(df: DataFrame, *columns: str) -> bool:
    """Return whether any combination of values in `columns`, including nulls, occurs in more than one row."""
    max_count = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_n_rows"))
        .agg(F.max("_n_rows"))
        .first()[0]
    )
    return (max_count or 0) > 1


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum and maximum of each column's finite values."""
    finite_df = df.select(
        *(
            F.when(is_finite(F.col(name)), F.col(name)).cast("double").alias(name)
            for name in columns
        )
    )
    statistics = {
        "n_values": F.count,
        "mean_value": F.avg,
        "stddev_value": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    return aggregate_per_column(
        finite_df,
        {
            column: {name: statistic(column) for name, statistic in statistics.items()}
            for column in columns
        },
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_name, category, n_rows and place (1 = most frequent) for the non-null values of string columns."""
    long_df = df.unpivot([], list(columns), "column_name", "category").dropna()
    counts_df = long_df.groupBy("column_name", "category").agg(
        F.count("*").alias("n_rows")
    )
    return with_row_number(
        counts_df, [F.desc("n_rows"), "category"], "place", by=["column_name"]
    )
