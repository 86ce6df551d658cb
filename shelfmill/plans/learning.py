"""Models trained on the stored laptops: price regression, type classification and market segmentation.

Both predictors treat every feature as categorical and ignore null, NaN and unseen values. Training is
deterministic and uses sums over all laptops, computed in a fixed number of passes.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.functions.numbers import is_finite
from shelfmill.operators.clustering import with_cluster
from shelfmill.operators.quantiles import flag_median_rows, median
from shelfmill.operators.regression import fit_effects, with_prediction
from shelfmill.plans.reports import write_report
from shelfmill.plans.star import MEASURES, COMPONENT_COLUMNS, Star
from shelfmill.runtime import run_concurrently, new_staging_path, materialize
from shelfmill.sources.models import save_model
from shelfmill.sources.tables import read_table
from shelfmill.sources.versioned import publish

SEED = 42
_SHARED_FEATURES = [
    "company",
    "ram",
    "memory",
    "opsys",
    *COMPONENT_COLUMNS,
    "size_class",
    "weight_class",
]
_PRICE_FEATURES = [*_SHARED_FEATURES, "type_name"]
_TYPE_FEATURES = [*_SHARED_FEATURES, "price_class"]

HASH_SLOTS = 2**14
# The type model has one weight per type and hash bucket, and must fit in driver memory.
_MAX_TYPE_WEIGHTS = 2**25
_ONE_CENT = 0.01
# The largest integer x for which exp(x) doesn't overflow a double.
_MAX_LOG_PRICE = 709


def add_features(laptops: DataFrame, star: Star) -> DataFrame:
    """Add the feature columns: component attributes and log-scale buckets for size, weight and price."""

    def bucketize(measure: str, log_base: float) -> Column:
        value = F.col(measure)
        return F.when(
            is_finite(value) & (value > 0), F.floor(F.log(log_base, value))
        ).cast("string")

    buckets = {
        "size_class": bucketize("inches", 1.03),
        "weight_class": bucketize("weight_kg", 1.1),
        "price_class": bucketize("price", 1.2),
    }
    return star.with_parts(laptops, "left").withColumns(buckets)


def train_price_model(star: Star) -> DataFrame:
    """Fit the effect of each feature value on the log price, so that effects are multiplicative on the price."""
    label = F.log(F.greatest("price", F.lit(_ONE_CENT)))
    return fit_effects(
        _build_training_data(star), label, _PRICE_FEATURES, refinement="product"
    )


def estimate_prices(
    model: DataFrame, laptops: DataFrame, star: Star, keep: list[str] | None = None
) -> DataFrame:
    """Return the distinct rows with a positive predicted_price, rounded to cents. The input price is not a feature.

    Scoring explodes each row into one row per feature, so limit `keep` to the required columns.
    """
    keep = keep or laptops.columns
    scored = with_prediction(
        add_features(laptops, star), model, [*_PRICE_FEATURES, "product"], keep
    )
    predicted_price = F.greatest(
        F.round(F.exp(F.least("prediction", F.lit(_MAX_LOG_PRICE))), 2),
        F.lit(_ONE_CENT),
    )
    return scored.select(*keep, predicted_price.alias("predicted_price"))


def train_type_model(star: Star, hash_slots: int = HASH_SLOTS) -> PipelineModel:
    """Train a naive Bayes laptop type classifier. `hash_slots` should far exceed the number of feature values."""
    training_data = _build_training_data(star)
    max_types = _MAX_TYPE_WEIGHTS // hash_slots
    if star.laptops.select("type_name").distinct().count() > max_types:
        raise ValueError(
            f"With {hash_slots} hash slots, at most {max_types} types can be told apart."
        )
    label_indexer = StringIndexer(inputCol="type_name", outputCol="label").fit(
        star.laptops
    )
    hasher = FeatureHasher(
        inputCols=_TYPE_FEATURES, outputCol="features", numFeatures=hash_slots
    )
    classifier = NaiveBayes(smoothing=0.01).fit(
        hasher.transform(label_indexer.transform(training_data))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=label_indexer.labels
    )
    return PipelineModel([hasher, classifier, label_converter])


def suggest_types(model: PipelineModel, laptops: DataFrame, star: Star) -> DataFrame:
    """Add predicted_type, which is always one of the stored types. The input type is not a feature."""
    return model.transform(add_features(laptops, star)).select(
        *laptops.columns, "predicted_type"
    )


def price_errors(scored: DataFrame, star: Star) -> DataFrame:
    """Compute the mean absolute error on unseen laptops, for the model and a stored-median baseline."""
    price_counts = star.laptops.groupBy("price").agg(F.count("*").alias("n"))
    baseline = (
        flag_median_rows(price_counts, [], "price", "n").agg(median("price")).first()[0]
    )
    price = F.col("price")
    return _filter_unseen_laptops(scored.filter(is_finite(price)), star).agg(
        F.count("*").alias("n_unseen"),
        F.avg(F.abs(price - F.col("predicted_price"))).alias("mean_absolute_error"),
        F.avg(F.abs(price - baseline)).alias("baseline_error"),
    )


def type_accuracy(scored: DataFrame, star: Star) -> DataFrame:
    """Compute the accuracy on unseen laptops, for the model and a baseline predicting the most frequent stored type."""
    baseline = (
        star.laptops.groupBy("type_name")
        .count()
        .orderBy(F.desc("count"), "type_name")
        .first()
        .type_name
    )
    actual = F.col("type_name")
    return _filter_unseen_laptops(scored.filter(actual.isNotNull()), star).agg(
        F.count("*").alias("n_unseen"),
        F.avg((actual == F.col("predicted_type")).cast("int")).alias("accuracy"),
        F.avg((actual == baseline).cast("int")).alias("baseline_accuracy"),
    )


def _build_training_data(star: Star) -> DataFrame:
    if star.laptops.isEmpty():
        raise ValueError("There are no stored laptops to learn from.")
    return add_features(star.laptops, star)


def _filter_unseen_laptops(laptops: DataFrame, star: Star) -> DataFrame:
    return laptops.filter(F.isnotnull("laptop_id")).join(
        star.laptops, "laptop_id", "left_anti"
    )


def predict_price(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a price for each pending change, save the model and report its error on unseen laptops."""
    star = Star.read(spark, data_dir)
    output = output or new_staging_path(spark, "price-model")
    model = publish(train_price_model(star), f"{output}/models/price")
    changes = read_table(spark, data_dir, "laptop_changes")
    scored = materialize(
        estimate_prices(model, changes, star, keep=["change_id", "laptop_id", "price"])
    )
    write_report(price_errors(scored, star), output, "price_errors")
    return scored.drop("price")


def predict_type(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hash_slots: int = HASH_SLOTS,
) -> DataFrame:
    """Predict a type for each pending change, save the model and report its accuracy on unseen laptops."""
    star, output = Star.read(spark, data_dir), output or new_staging_path(
        spark, "type-model"
    )
    model = train_type_model(star, hash_slots)
    predictions = suggest_types(
        model, read_table(spark, data_dir, "laptop_changes"), star
    )
    scored = materialize(
        predictions.select(
            "change_id", "laptop_id", "type_name", "predicted_type"
        ).distinct()
    )
    run_concurrently(
        spark,
        lambda: save_model(spark, model, f"{output}/models/type"),
        lambda: write_report(type_accuracy(scored, star), output, "type_accuracy"),
    )
    return scored.drop("laptop_id")


def laptop_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_segments: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the stored laptops by size, weight and price into market segments, numbered by ascending price."""
    laptops = read_table(spark, data_dir, "stored_laptops").select(
        "laptop_id", *MEASURES
    )
    segmented = with_cluster(laptops, MEASURES, n_segments, seed, "segment")
    means = (F.avg(measure).alias(f"avg_{measure}") for measure in MEASURES)
    summary = segmented.groupBy("segment").agg(F.count("*").alias("n_laptops"), *means)
    write_report(summary, output or new_staging_path(spark, "segments"), "segments")
    return segmented.select("laptop_id", "segment")
