"""Helpers for checkpointing and staging intermediate results, and running independent steps concurrently."""

import pickle
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfmill.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which outlives any executor.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        configured_dir is None or _is_child_path(current_dir, configured_dir)
    ):
        return current_dir
    if configured_dir is None and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfmill-"))
    return sc.getCheckpointDir()


def _is_child_path(path: str, parent_dir: str) -> bool:
    """Check whether `path` is a direct child of `parent_dir`, which may be relative or lack a URI scheme."""
    return posixpath.dirname(path).endswith(
        posixpath.normpath(urlparse(parent_dir).path).lstrip("./")
    )


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the result with its lineage truncated."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the named aggregate metrics, collected in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    materialized, metrics = materialize_measured(rows, n_rows=F.count("*"))
    return materialized, metrics["n_rows"]


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` as Parquet under the checkpoint directory and read them back.

    More expensive than `materialize`, but enables column and partition pruning downstream.
    """
    return _stage_as_parquet(
        new_staging_path(rows.sparkSession, "staged"), rows, partition_by
    )


@contextmanager
def staging(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like `stage`, but as a context manager that deletes the staging directory on exit."""
    staging_dir = Location(
        rows.sparkSession, new_staging_path(rows.sparkSession, "staged")
    )
    try:
        yield _stage_as_parquet(staging_dir.path, rows, partition_by)
    finally:
        staging_dir.remove()


def _stage_as_parquet(
    path: str, rows: DataFrame, partition_by: tuple[str, ...]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition by `key_columns` for compute-heavy work that AQE would coalesce into too few partitions."""
    # Hash the key, or Spark would skip the shuffle for rows just grouped by that key and coalesce their partitions.
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), F.xxhash64(*key_columns)
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small ones don't leave the cluster idle.

    Results are returned in submission order. Exceptions are raised only after every step has finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
