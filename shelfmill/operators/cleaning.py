"""Row-level operators for dropping or filling missing values and filtering by search terms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.logic import any_of, holds
from shelfmill.functions.numbers import is_missing
from shelfmill.functions.text import is_blank


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns` (all columns by default)."""
    return df.filter(
        ~any_of(is_missing(df.schema[name]) for name in columns or df.columns)
    )


def fill_missing(
    df: DataFrame,
    blank_defaults: Mapping[str, str],
    null_defaults: Mapping[str, object],
) -> DataFrame:
    """Replace blank strings and nulls with defaults, and add n_filled with the number of replacements per row."""
    rules = {
        name: (is_blank(F.col(name)), default)
        for name, default in blank_defaults.items()
    }
    rules |= {
        name: (F.isnull(name), default) for name, default in null_defaults.items()
    }
    filled = {
        name: F.when(needs_fill, default).otherwise(F.col(name))
        for name, (needs_fill, default) in rules.items()
    }
    n_filled = sum(
        (needs_fill.cast("int") for needs_fill, _ in rules.values()), F.lit(0)
    )
    return df.withColumns({**filled, "n_filled": n_filled})


def filter_by_terms(df: DataFrame, terms: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Keep rows that match any term and add a boolean flag column per term.

    `terms` maps each flag name to (column, literal substring).
    """
    matches = {
        flag: F.col(column).contains(text) for flag, (column, text) in terms.items()
    }
    return df.filter(any_of(matches.values())).withColumns(
        {flag: holds(match) for flag, match in matches.items()}
    )
