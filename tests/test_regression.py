"""Test the additive model against NumPy's least-squares solution on the full design matrix."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmill.operators.regression import INTERCEPT_TERM, fit_effects
from tests.support import frame, settings

SCHEMA = "a string, b string, fine string, y double"


def test_joint_effects_match_ridge_solution_across_partitions_and_batches(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("pqr"), rng.choice(["s", "é", None]), None, rng.gauss(5, 2))
        for _ in range(200)
    ]
    terms = [INTERCEPT_TERM, "a=p", "a=q", "a=r", "b=s", "b=é"]
    design = np.array(
        [
            [term in (INTERCEPT_TERM, f"a={a}", f"b={b}") for term in terms]
            for a, b, _, _ in rows
        ],
        float,
    )
    ridge = np.diag(np.sqrt(0.001 * design.sum(axis=0)))[1:]
    expected = np.linalg.lstsq(
        np.vstack([design, ridge]), [row[-1] for row in rows] + [0] * len(ridge)
    )[0]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        effects = fit_effects(
            frame(spark, SCHEMA, rows).repartition(3), F.col("y"), ["a", "b"], "fine"
        ).collect()
    assert dict(effects) == pytest.approx(dict(zip(terms, expected)))


def test_empty_input_returns_only_zero_intercept(spark):
    assert dict(
        fit_effects(frame(spark, SCHEMA, []), F.col("y"), ["a", "b"], "fine").collect()
    ) == {INTERCEPT_TERM: 0}
