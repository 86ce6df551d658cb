"""Additive regression on categorical features, with a separate effect for every feature value, however rare.

The most frequent values, which co-occur the most, are fitted jointly by least squares. Every other value then gets
the mean residual of its rows, shrunk towards zero. The model is stored as a DataFrame, so its size is unbounded.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill import schemas
from shelfmill.operators.joins import Lookup
from shelfmill.operators.reshaping import create_literal_df
from shelfmill.runtime import materialize

# Present on every row. All other terms have the form 'feature=value'.
INTERCEPT_TERM = "base"
# A value's mean is shrunk as if it had this many additional rows with zero residual.
_PRIOR_ROWS = 1
# Ridge penalty for a jointly fitted value, per row containing it. Gives perfectly collinear values a unique solution.
_RIDGE_PENALTY = 0.001


def fit_effects(
    df: DataFrame,
    label: Column,
    features: Sequence[str],
    refinement: str,
    n_joint: int = 1024,
) -> DataFrame:
    """Fit the model and return term and effect, such that the sum of a row's effects approximates its `label`.

    `refinement` is a feature nested within the others, such as product within manufacturer. It is fitted last so it
    doesn't absorb their effects. `n_joint` sets the size of the linear system; the remaining values are still fitted.
    """
    terms_df = df.select(
        label.alias("label"),
        _terms(features).alias("terms"),
        _term(refinement).alias("fine_term"),
    )
    train_df = materialize(
        terms_df.withColumn("example", F.monotonically_increasing_id())
    )
    counts_df = (
        train_df.select(F.explode("terms").alias("term"))
        .filter(F.col("term") != INTERCEPT_TERM)
        .groupBy("term")
        .count()
    )
    common = [
        INTERCEPT_TERM,
        *(
            row.term
            for row in counts_df.orderBy(F.desc("count"), "term")
            .limit(n_joint)
            .collect()
        ),
    ]
    effects = _solve_least_squares(train_df, common)
    solution = [
        {"term": term, "effect": effect}
        for term, effect in zip(common, effects.tolist())
    ]
    joint_df = create_literal_df(
        df.sparkSession,
        schemas.columns(term=schemas.TEXT, effect=schemas.DOUBLE),
        solution,
    )

    adjusted_df = train_df.mapInArrow(
        partial(_compute_residuals, common, effects), train_df.schema.toNullable()
    )
    residuals_df = materialize(adjusted_df.withColumnRenamed("label", "residual"))
    exploded_df = residuals_df.withColumn("term", F.explode_outer("terms"))
    # Split each row's residual among its rare terms.
    rare_effects = Lookup.of(_regularised_means(exploded_df, "term", F.size("terms")))
    final_residuals_df = (
        rare_effects.join(exploded_df, ["term"])
        .groupBy("example", "fine_term")
        .agg((F.first("residual") - F.zeroifnull(F.sum("effect"))).alias("residual"))
    )
    return joint_df.union(rare_effects.rows).union(
        _regularised_means(final_residuals_df, "fine_term", F.lit(1))
    )


def with_prediction(
    df: DataFrame, effects: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return `id_cols` and prediction per distinct row of `id_cols` and features. Null and unseen values add 0."""
    terms_df = df.select(*id_cols, _terms(features).alias("terms")).distinct()
    exploded_df = terms_df.select(
        *id_cols, F.xxhash64("terms").alias("variant"), F.explode("terms").alias("term")
    )
    # Sum as decimals so the result doesn't depend on row order.
    total = (
        F.sum(F.col("effect").cast("decimal(18,9)")).cast("double").alias("prediction")
    )
    return (
        Lookup.of(effects)
        .join(exploded_df, ["term"], "inner")
        .groupBy(*id_cols, "variant")
        .agg(total)
        .drop("variant")
    )


def _term(feature: str) -> Column:
    return F.concat(F.lit(f"{feature}="), feature)


def _terms(features: Sequence[str]) -> Column:
    return F.array_compact(F.array(F.lit(INTERCEPT_TERM), *map(_term, features)))


def _regularised_means(df: DataFrame, term_col: str, weight: Column) -> DataFrame:
    effect = (F.sum("residual") / (F.sum(weight) + _PRIOR_ROWS)).alias("effect")
    return (
        df.filter(F.isnotnull(term_col))
        .groupBy(F.col(term_col).alias("term"))
        .agg(effect)
    )


def _solve_least_squares(train_df: DataFrame, common: list[str]) -> np.ndarray:
    """Solve for the effects of the `common` terms, accumulating the normal equations across partitions in one pass."""
    n_terms = len(common)
    partial_df = train_df.select("label", "terms").mapInArrow(
        partial(_accumulate_normal_equations, common), "cell long, sum double"
    )
    sums = partial_df.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    equations = np.zeros((n_terms + 1, n_terms + 1))
    equations.flat[sums["cell"].to_numpy()] = sums["sum"].to_numpy()
    gram_matrix = equations[:n_terms, :n_terms]
    label_sums = equations[:n_terms, n_terms]
    penalties = _RIDGE_PENALTY * np.diag(gram_matrix) * (np.arange(n_terms) > 0) + (
        np.diag(gram_matrix) == 0
    )
    return np.linalg.solve(
        gram_matrix + np.triu(gram_matrix, 1).T + np.diag(penalties), label_sums
    )


def _accumulate_normal_equations(
    common: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of the term co-occurrence matrix, with each term's label sum in an extra column."""
    dim = len(common) + 1
    gram_matrix = np.zeros(dim**2)
    label_sums = np.zeros(dim)
    for batch in filter(len, batches):
        lengths, term_indices = _places(batch["terms"], common)
        padded = np.full((len(batch), lengths.max()), len(common))
        padded[np.arange(lengths.max()) < lengths[:, None]] = term_indices
        gram_matrix += np.bincount(
            (dim * padded[:, :, None] + padded[:, None, :]).ravel(), minlength=dim**2
        )
        label_sums += np.bincount(
            term_indices, np.repeat(batch["label"].to_numpy(), lengths), dim
        )
    equations = np.triu(
        np.column_stack([gram_matrix.reshape(dim, dim)[:-1, :-1], label_sums[:-1]])
    )
    nonzero_indices = np.flatnonzero(equations)
    yield pa.record_batch(
        {"cell": nonzero_indices, "sum": equations.flat[nonzero_indices]}
    )


def _compute_residuals(
    common: list[str], effects: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove the `common` terms from each example and subtract their effects from its label."""
    for batch in filter(len, batches):
        lengths, term_indices = _places(batch["terms"], common)
        row_indices = np.repeat(np.arange(len(batch)), lengths)
        is_rare = term_indices == len(common)
        residuals = batch["label"].to_numpy() - np.bincount(
            row_indices, np.append(effects, 0)[term_indices]
        )
        offsets = np.searchsorted(row_indices[is_rare], np.arange(len(batch) + 1))
        rare_terms = pa.ListArray.from_arrays(
            offsets, batch["terms"].flatten().filter(is_rare)
        )
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns))
            | {"label": residuals, "terms": rare_terms}
        )


def _places(terms: pa.ListArray, common: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's term count and each term's index in `common`, or `len(common)` if it is absent."""
    term_indices = pc.index_in(terms.flatten(), value_set=pa.array(common)).fill_null(
        len(common)
    )
    return terms.value_lengths().to_numpy(), term_indices.to_numpy()
