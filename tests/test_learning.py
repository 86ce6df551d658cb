"""Tests that the models outperform their baselines on held-out laptops and handle invalid rows."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmill.operators.clustering import with_cluster
from shelfmill.plans import learning
from shelfmill.plans.star import MEASURES, Star
from shelfmill.sources.models import load_model
from shelfmill.sources.tables import read_table
from shelfmill.sources.versioned import Table
from tests.support import as_dict, frame, read_table_rows, values


def get_new_laptop_changes(data_dir):
    excluded_ids = {
        None,
        *(row["laptop_id"] for row in read_table_rows(data_dir, "stored_laptops")),
    }
    changes = {
        row["change_id"]: row for row in read_table_rows(data_dir, "laptop_changes")
    }
    return [
        change for change in changes.values() if change["laptop_id"] not in excluded_ids
    ]


def read_changes_with_overrides(spark, data_dir, **overrides):
    return read_table(spark, data_dir, "laptop_changes").withColumns(
        {k: F.lit(v) for k, v in overrides.items()}
    )


def test_price_model_outperforms_median_baseline(spark, sample_tables, tmp_path):
    predicted = as_dict(
        learning.predict_price(spark, sample_tables, str(tmp_path)),
        "change_id",
        "predicted_price",
    )
    held_out = [
        c
        for c in get_new_laptop_changes(sample_tables)
        if c["price"] is not None and math.isfinite(c["price"])
    ]
    median = statistics.median(
        row["price"] for row in read_table_rows(sample_tables, "stored_laptops")
    )
    mae = statistics.fmean(
        abs(change["price"] - predicted[change["change_id"]]) for change in held_out
    )
    baseline_mae = statistics.fmean(
        abs(change["price"] - median) for change in held_out
    )
    assert mae <= baseline_mae / 2
    metrics = Table(spark, tmp_path / "reports" / "price_errors").read().first()
    assert tuple(metrics) == pytest.approx((len(held_out), mae, baseline_mae))

    saved_model = Table(spark, f"{tmp_path}/models/price").read()
    star = Star.read(spark, sample_tables)
    repriced_df = learning.estimate_prices(
        saved_model, read_changes_with_overrides(spark, sample_tables, price=1.0), star
    )
    assert as_dict(repriced_df, "change_id", "predicted_price") == predicted


def test_price_model_captures_rare_company_and_product_effects(spark, tiny_tables):
    stored_star = Star.read(spark, tiny_tables)
    base_columns = {
        name: F.lit(value)
        for name, value in stored_star.laptops.first().asDict().items()
    }
    # Use more companies than the model fits jointly, with the most expensive one being the least frequent.
    overrides = {
        "company": F.expr("if(id < 25, 'Rare', string(id % 1499))"),
        "product": F.expr("if(id < 25, string(id), if(id % 2 = 0, 'Basic', 'Deluxe'))"),
        "price": F.expr("if(id < 25, 9000D, if(id % 2 = 0, 300D, 3000D))"),
    }
    star = Star(
        spark.range(60_000).withColumns(base_columns | overrides),
        stored_star.dimensions,
    )
    test_df = star.laptops.filter("id IN (0, 100, 101)").withColumn(
        "product", F.expr("nullif(product, '0')")
    )
    predictions_df = learning.estimate_prices(
        learning.train_price_model(star), test_df, star
    )
    assert as_dict(predictions_df, "id", "predicted_price") == pytest.approx(
        {0: 9_000, 100: 300, 101: 3_000}, rel=0.1
    )


def test_type_model_outperforms_majority_class_baseline(spark, sample_tables, tmp_path):
    predicted = as_dict(
        learning.predict_type(spark, sample_tables, str(tmp_path)),
        "change_id",
        "predicted_type",
    )
    held_out = [
        change
        for change in get_new_laptop_changes(sample_tables)
        if change["type_name"] is not None
    ]
    ((majority_class, _),) = Counter(
        row["type_name"] for row in read_table_rows(sample_tables, "stored_laptops")
    ).most_common(1)
    accuracy = statistics.fmean(
        change["type_name"] == predicted[change["change_id"]] for change in held_out
    )
    baseline_accuracy = statistics.fmean(
        change["type_name"] == majority_class for change in held_out
    )
    assert 1 - accuracy <= (1 - baseline_accuracy) / 2
    metrics = Table(spark, tmp_path / "reports" / "type_accuracy").read().first()
    assert tuple(metrics) == pytest.approx((len(held_out), accuracy, baseline_accuracy))

    saved_model = load_model(spark, f"{tmp_path}/models/type")
    star = Star.read(spark, sample_tables)
    relabelled_df = learning.suggest_types(
        saved_model,
        read_changes_with_overrides(spark, sample_tables, type_name="Toaster"),
        star,
    )
    assert as_dict(relabelled_df, "change_id", "predicted_type") == predicted


def test_invalid_changes_each_get_one_valid_prediction(spark, awkward_tables):
    change_ids = sorted(
        {row["change_id"] for row in read_table_rows(awkward_tables, "laptop_changes")}
    )
    prices_df = learning.predict_price(spark, awkward_tables)
    types_df = learning.predict_type(spark, awkward_tables)
    assert values(prices_df) == values(types_df) == change_ids
    assert all(0 < price < math.inf for price in values(prices_df, "predicted_price"))
    stored_types = {
        row["type_name"] for row in read_table_rows(awkward_tables, "stored_laptops")
    }
    assert set(values(types_df, "predicted_type")) <= stored_types


def test_predict_price_raises_on_empty_training_data(spark, empty_tables):
    with pytest.raises(ValueError, match="no stored laptops"):
        learning.predict_price(spark, empty_tables)


def test_segments_are_compact_converged_and_reported(spark, sample_tables, tmp_path):
    segment_by_id = as_dict(
        learning.laptop_segments(spark, sample_tables, str(tmp_path)),
        "laptop_id",
        "segment",
    )
    laptops = read_table_rows(sample_tables, "stored_laptops")
    features = np.array([[laptop[name] for name in MEASURES] for laptop in laptops])
    points = (features - features.mean(0)) / features.std(0)
    labels = np.array([segment_by_id[row["laptop_id"]] for row in laptops]) - 1
    centroids = np.array([points[labels == segment].mean(0) for segment in range(6)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.3 * (points**2).sum()
    )

    for segment, *stats in (
        Table(spark, tmp_path / "reports" / "segments").read().collect()
    ):
        members = features[labels == segment - 1]
        assert stats == pytest.approx([len(members), *members.mean(0)])


@pytest.mark.parametrize("n_points", [0, 1, 2, 6])
def test_up_to_k_distinct_points_get_separate_clusters_despite_skew(spark, n_points):
    df = frame(
        spark,
        "constant double, x double",
        [(1.0, float(n)) for n in range(n_points) for _ in range(3**n)],
    )
    clustered_df = with_cluster(df, ["constant", "x"], 6, seed=1, name="cluster")
    assert as_dict(clustered_df, "x", "cluster") == {
        float(n): n + 1 for n in range(n_points)
    }


def test_clusters_are_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("id", "sin(id) AS x", "cos(3 * id) AS y")
    first_df, second_df = (
        with_cluster(input_df, ["x", "y"], 5, seed=1, name="cluster")
        for input_df in (df, df.repartition(3))
    )
    assert as_dict(first_df, "id", "cluster") == as_dict(second_df, "id", "cluster")
