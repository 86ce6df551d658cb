"""Numeric expressions for missing-value checks, finiteness checks and rounding."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def is_floating(field: StructField) -> bool:
    """Check whether the field has a floating-point type, and so can hold NaN and infinity."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def is_missing(field: StructField) -> Column:
    """Check for null, or NaN in a floating-point column. The string 'NaN' does not count as missing."""
    value = F.col(field.name)
    return value.isNull() | F.isnan(value) if is_floating(field) else value.isNull()


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input.

    Written as a range check to allow predicate pushdown.
    """
    return value.between(-sys.float_info.max, sys.float_info.max)


def exceeds(value: Column, limit: float) -> Column:
    """Check `value > limit`, returning false for NaN, which Spark orders above all other values."""
    return (value > limit) & ~F.isnan(value)


def round_if_floating(field: StructField, decimals: int = 2) -> Column:
    """Round a floating-point column half up. Other columns are returned unchanged."""
    return (
        F.round(field.name, decimals).alias(field.name)
        if is_floating(field)
        else F.col(field.name)
    )
