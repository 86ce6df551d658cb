"""Direct file I/O from Spark tasks to shared storage: a mounted directory, HDFS or an object store."""

import posixpath
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmill.runtime import new_staging_path
from shelfmill.sources.storage import Location

# Lists the files in an output directory. Spark commits it, so it excludes orphan files from failed tasks.
MANIFEST = "manifest.parquet"
_MAX_OPEN_INBOXES = 8


def prepare_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the URI that tasks use to access `output_dir`. Raise if it already contains committed output."""
    if Location(spark, f"{output_dir}/{MANIFEST}").exists():
        raise FileExistsError(f"{output_dir} has been written before")
    return Location(spark, output_dir).uri()


def unique_file_name(suffix: str) -> str:
    """Return a file name that is unique across tasks and task attempts."""
    return f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Create a file and return a buffered output stream for it."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@dataclass(frozen=True)
class Inboxes:
    """A Parquet table on shared storage, partitioned by `address` so that each task reads only its own partition.

    This provides a small side input to each partition of texts. A join would shuffle the texts instead, and a
    broadcast would send the side inputs of all partitions to every executor.
    """

    folder: str
    schema: StructType

    @classmethod
    def deliver(cls, df: DataFrame, grouped: bool = False) -> "Inboxes":
        """Write `df` partitioned by its integer `address` column. Skip the shuffle if it is already `grouped` by it."""
        staging_path = new_staging_path(df.sparkSession, "inboxes")
        (df if grouped else df.repartition("address")).write.partitionBy(
            "address"
        ).parquet(staging_path)
        return cls(staging_path, df.schema)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read all partitions as a DataFrame."""
        return spark.read.schema(self.schema).parquet(self.folder)

    def read(self, address: int) -> pa.Table:
        """Read the partition for `address` from within a task."""
        filesystem, path = _resolve_filesystem(f"{self.folder}/address={address}")
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            return to_arrow_schema(self.schema).empty_table().drop_columns("address")
        return pq.read_table(
            path, filesystem=filesystem, partitioning=None, use_threads=False
        )

    def finder(self, key: str) -> Callable[[pa.Array, np.ndarray], pd.DataFrame]:
        """Return a function, for use within a task, that looks up one row per `key` value in the given partitions.

        Missing keys fall back to a scan of all partitions. This is slow, but keeps the result correct when the input
        is partitioned non-deterministically.
        """
        load_partition = lru_cache(_MAX_OPEN_INBOXES)(
            lambda address: self.read(address).to_pandas().set_index(key)
        )

        def lookup(addresses: pa.Array, key_values: np.ndarray) -> pd.DataFrame:
            lookup_pdf = pd.concat(map(load_partition, addresses.unique().to_pylist()))
            if len(missing := key_values[lookup_pdf.index.get_indexer(key_values) < 0]):
                filesystem, path = _resolve_filesystem(self.folder)
                fallback = pq.read_table(
                    path,
                    filesystem=filesystem,
                    partitioning=None,
                    filters=[(key, "in", missing)],
                )
                lookup_pdf = lookup_pdf.combine_first(
                    fallback.to_pandas().drop_duplicates(key).set_index(key)
                )
            return lookup_pdf.loc[key_values]

        return lookup
