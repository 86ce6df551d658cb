"""Helpers for unpivoting columns and building DataFrames from literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_single_row_df(
    spark: SparkSession, schema: StructType, *values: object
) -> DataFrame:
    """Create a single-row DataFrame from literals. Unlike `createDataFrame`, this needs no Python worker."""
    exprs = (
        F.lit(value).cast(field.dataType).alias(field.name)
        for field, value in zip(schema, values, strict=True)
    )
    return spark.range(1, numPartitions=1).select(*exprs)


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal of numbers, strings or dicts. Unlike `lit`, this passes all values in one JVM call."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: list[dict]
) -> DataFrame:
    """Create a small DataFrame of numbers and strings without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, schema.simpleString()))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return create_single_row_df(spark, schema, *[None] * len(schema)).limit(0)


def to_long_format(
    df: DataFrame,
    label_col: str,
    entries: Mapping[str, Mapping[str, Column]],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry, with the entry's name in `label_col` followed by its values.

    Like `unpivot`, but supports multiple value columns of different types. All entries must have the same value names.
    """
    value_names = list(next(iter(entries.values())))
    exprs = [
        expr
        for name, values in entries.items()
        for expr in (F.lit(name), *(values[v] for v in value_names))
    ]
    return df.select(
        *id_cols, F.stack(F.lit(len(entries)), *exprs).alias(label_col, *value_names)
    )


def aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per column, identified by column_name."""
    structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        for column, exprs in aggregates.items()
    ]
    return df.agg(F.array(*structs).alias("columns")).select(F.inline("columns"))


def with_column_computed_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column for an expensive expression. With plain `withColumn`, Spark inlines it into every filter on it."""
    return df.withColumn(output_col, F.explode(F.array(expr)))
