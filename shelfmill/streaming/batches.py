"""Helpers for reading tables as streams and processing micro-batches with `foreachBatch`."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from shelfmill import schemas
from shelfmill.sources.storage import Location
from shelfmill.sources.tables import read_table, table_path
from shelfmill.sources.versioned import Table

REPLAY_BATCHES = 3
_BYTES_PER_LANDED_FILE = 2**19


class MicroBatch(NamedTuple):
    """A micro-batch whose rows, number and label are stable across retries."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def label(self) -> str:
        return f"{self.stream_id}-{self.number}"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `path`, using the given schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(path))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an input table as about `n_batches` micro-batches to backfill a streaming job's output.

    The table's files are streamed in place. If it has too few files, it is first repartitioned into
    `<output>/landing`, where the same files are reused on restart.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        landing = Table(spark, f"{output}/landing/{name}")
        bytes_per_batch = Location(spark, path).size().n_bytes // n_batches
        n_files = n_batches * min(
            bytes_per_batch // _BYTES_PER_LANDED_FILE + 1,
            spark.sparkContext.defaultParallelism,
        )
        landing.create(df.repartition(n_files))
        (path,) = landing.folders()
    return read_parquet_stream(
        spark, path, schemas.TABLES[name], math.ceil(n_files / n_batches)
    )


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    handler: Callable[[MicroBatch], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` for each micro-batch and checkpoints to `<output>/progress`.

    With a trigger interval `every`, such as '1 minute', it runs until stopped; otherwise it stops once caught up.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. If the checkpoint is lost, batch IDs restart from 0 but get
        # new labels, so they aren't mistaken for committed batches.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(MicroBatch(batch_df, batch_id, query_id[:8]))

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/progress"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
