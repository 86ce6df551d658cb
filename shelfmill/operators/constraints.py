"""Primary key, not-null and foreign key validation, and row-level table comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.logic import (
    all_matching_labels,
    all_of,
    any_of,
    first_matching_label,
)
from shelfmill.functions.numbers import is_finite
from shelfmill.operators.joins import star_join
from shelfmill.operators.reshaping import to_long_format


class ConstraintViolation(Exception):
    """Raised when rows violate a required constraint."""


def find_key_violations(df: DataFrame, key: str, position_col: str) -> DataFrame:
    """Find duplicate and null values of `key`.

    Returns `key`, problem ('repeated' or 'missing'), n_rows, n_versions (distinct combinations of all other
    columns except `position_col`), first_<position_col> and last_<position_col>.
    """
    first_col = f"first_{position_col}"
    last_col = f"last_{position_col}"
    versions_df = df.groupBy([name for name in df.columns if name != position_col]).agg(
        F.count("*").alias("n_rows"),
        F.min(position_col).alias(first_col),
        F.max(position_col).alias(last_col),
    )
    key_stats_df = versions_df.groupBy(key).agg(
        first_matching_label(
            {"missing": F.isnull(key), "repeated": F.sum("n_rows") > 1}
        ).alias("problem"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min(first_col).alias(first_col),
        F.max(last_col).alias(last_col),
    )
    return key_stats_df.filter(F.isnotnull("problem"))


def find_missing_values(
    df: DataFrame,
    required_cols: Sequence[str],
    finite_cols: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per invalid value, with `keep`, column_name and problem ('missing' or 'not_finite')."""
    checks = {
        name: {
            "problem": first_matching_label(
                _value_violation_conditions(name, finite_cols)
            )
        }
        for name in required_cols
    }
    invalid_df = df.filter(
        any_of(check["problem"].isNotNull() for check in checks.values())
    )
    return to_long_format(invalid_df, "column_name", checks, keep).filter(
        F.isnotnull("problem")
    )


def find_foreign_key_violations(
    df: DataFrame, parents: Mapping[str, DataFrame], keep: Sequence[str]
) -> DataFrame:
    """Return one row per non-null foreign key without a parent row, with `keep`, column_name and missing_id.

    `parents` maps each foreign key column to its parent table, whose primary key has the same name.
    """
    joined_df, is_orphan = _join_parent_keys(df, parents)
    missing_ids = {
        name: {"missing_id": F.when(is_orphan[name], F.col(name))} for name in parents
    }
    return to_long_format(joined_df, "column_name", missing_ids, keep).filter(
        F.isnotnull("missing_id")
    )


def with_rejection_reason(
    df: DataFrame,
    finite_cols: Sequence[str] = (),
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add `reason`, such as 'missing:ram,unknown:cpu_id': everything wrong with the row, or '' if nothing is.

    All columns are required.
    """
    joined_df, is_orphan = _join_parent_keys(df, parents or {})
    violations = {
        f"{violation}:{name}": condition
        for name in df.columns
        for violation, condition in _value_violation_conditions(
            name, finite_cols
        ).items()
    }
    violations |= {
        f"unknown:{name}": condition for name, condition in is_orphan.items()
    }
    return joined_df.select(
        *df.columns, all_matching_labels(violations).alias("reason")
    )


def enforce_constraints(
    df: DataFrame,
    key_cols: Sequence[str],
    parents: Mapping[str, DataFrame] | None = None,
) -> None:
    """Raise unless `key_cols` form a unique key, no value is null and every foreign key has exactly one parent row."""
    checked_df = with_rejection_reason(df, parents=parents)
    n_rows = F.count("*").alias("n_rows")
    n_faulty = F.count_if(F.col("reason") != "").alias("n_faulty")
    violations_df = (
        checked_df.groupBy(*key_cols)
        .agg(n_rows, n_faulty)
        .filter("n_rows > 1 OR n_faulty > 0")
    )
    if first_violation := violations_df.select(*key_cols).orderBy(*key_cols).first():
        example = first_violation.asDict()
        is_example = all_of(
            F.col(name).eqNullSafe(value) for name, value in example.items()
        )
        reason = (
            checked_df.filter(is_example).agg(F.max("reason")).first()[0] or "repeated"
        )
        raise ConstraintViolation(
            f"{violations_df.count()} keys break constraints, such as {example}: {reason}"
        )


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the tables, with `surplus` as the actual minus the expected count."""
    signed_df = expected.withColumn("surplus", F.lit(-1)).unionByName(
        actual.withColumn("surplus", F.lit(1))
    )
    return (
        signed_df.groupBy(expected.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )


def fingerprint(columns: Sequence[str], condition: Column | None = None) -> Column:
    """Return an order-independent aggregate checksum that identifies a multiset of rows, barring a 64-bit collision."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    digest = F.xxhash64(*columns, *(F.isnull(name) for name in columns)).cast(
        "decimal(28,0)"
    )
    return F.sum(digest if condition is None else F.when(condition, digest))


def require_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    """Raise unless both tables contain the same rows. Rows are only shuffled to report an example mismatch."""
    combined_df = expected.withColumn("_actual", F.lit(False)).unionByName(
        actual.withColumn("_actual", F.lit(True))
    )
    columns = expected.columns
    is_actual = F.col("_actual")
    expected_hash, actual_hash = combined_df.agg(
        fingerprint(columns, ~is_actual), fingerprint(columns, is_actual)
    ).first()
    if expected_hash != actual_hash:
        example = diff_rows(expected, actual).first()
        raise ConstraintViolation(
            f"Rows were altered, lost or added, such as {example}"
        )


def _value_violation_conditions(
    name: str, finite_cols: Sequence[str]
) -> dict[str, Column]:
    conditions = {"missing": F.isnull(name)}
    if name in finite_cols:
        conditions["not_finite"] = ~is_finite(F.col(name))
    return conditions


def _join_parent_keys(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    parent_keys = {
        name: parent.select(name, F.lit(True).alias(f"_has_{name}"))
        for name, parent in parents.items()
    }
    return star_join(df, parent_keys, "left"), {
        name: F.isnotnull(name) & F.isnull(f"_has_{name}") for name in parents
    }
