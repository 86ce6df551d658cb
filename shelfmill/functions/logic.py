"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or '' if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
