"""k-means clustering on standardised columns, independent of input partitioning and row order."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.runtime import materialize, materialize_with_count

_POINTS_PER_TASK = 100_000
_N_RESTARTS = 10


def with_cluster(
    df: DataFrame, columns: Sequence[str], k: int, seed: int, name: str
) -> DataFrame:
    """Add column `name` with a cluster id from 1 to `k`, ordered by centroid value in the last of `columns`.

    Feature values must be finite. The model is trained on distinct points weighted by row count. No cluster is
    empty, provided there are at least `k` distinct points.
    """
    stats = df.agg(
        *(F.struct(F.avg(column), F.stddev_pop(column)) for column in columns)
    ).first()
    scaled = (
        (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
        for column, (mean, stddev) in zip(columns, stats)
    )
    features = array_to_vector(F.array(*scaled)).alias("features")

    points_df, n_points = materialize_with_count(
        df.groupBy(*columns).agg(F.count("*").alias("weight"))
    )
    if n_points < 2:
        return df.withColumn(name, F.lit(1))
    # Initial centroids are sampled per partition, so partition and sort by value to make the result deterministic.
    partitioned_df = points_df.repartition(
        n_points // _POINTS_PER_TASK + 1, *columns
    ).sortWithinPartitions(*columns)
    training_df = materialize(partitioned_df.select(features, "weight"))

    for attempt in range(_N_RESTARTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 + k * attempt,
            tol=5e-3,
            maxIter=100,
            weightCol="weight",
        )
        model = kmeans.fit(training_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == min(k, n_points):
            break
    else:
        raise RuntimeError(
            f"k-means left a cluster empty in each of {_N_RESTARTS} attempts"
        )

    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    cluster_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    return model.transform(df.select("*", features)).select(
        *df.columns, cluster_ids[F.col("prediction")].alias(name)
    )
