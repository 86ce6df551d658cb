"""Streaming ingestion of CSV listing files, processing each line exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmill import schemas
from shelfmill.plans.ingest import LISTING_CSV
from shelfmill.runtime import run_concurrently, new_staging_path, materialize
from shelfmill.sources.csv_lines import ACCEPTED, REJECTED, number_lines, scan_lines
from shelfmill.sources.versioned import Quarantine, Table
from shelfmill.streaming.batches import MicroBatch, replay_table, start_foreach_batch

# Each batch of files gets its own range of row numbers, so row numbers increase in arrival order.
_ROW_NUMBERS_PER_BATCH = 2**38
_FILE_STATS_SCHEMA = schemas.columns(
    file_name=schemas.TEXT,
    n_lines=schemas.LONG,
    n_accepted=schemas.LONG,
    n_rejected=schemas.LONG,
    max_price=schemas.DOUBLE,
)


class CsvIngestor:
    """Appends typed rows to `<output>/listings`, quarantines invalid lines and tracks per-file statistics."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        self.listings = Table(spark, f"{output}/listings", schemas.NUMBERED_LISTING)
        self.quarantine = Quarantine(spark, output, "lines")
        self._tallies = Table(spark, f"{output}/tallies", _FILE_STATS_SCHEMA)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Ingest a stream of numbered lines. A file's lines may span several batches and arrive out of order."""
        return start_foreach_batch(
            lines,
            self._output,
            lambda batch: self._take(batch.rows, batch.label),
            every,
        )

    def watch(self, input_dir: str, every: str | None = None) -> StreamingQuery:
        """Ingest CSV files as they arrive in `input_dir`."""

        def ingest_batch(batch: MicroBatch) -> None:
            row_no = F.col("row_no") + batch.number * _ROW_NUMBERS_PER_BATCH
            self._take(
                number_lines(batch.rows).withColumn("row_no", row_no), batch.label
            )

        return start_foreach_batch(
            scan_lines(self._spark.readStream, input_dir),
            self._output,
            ingest_batch,
            every,
        )

    def files(self) -> DataFrame:
        """Return each file's total, accepted and rejected line counts so far, and its maximum accepted price."""
        counts = (
            F.sum(name).alias(name) for name in ("n_lines", "n_accepted", "n_rejected")
        )
        return (
            self._tallies.read()
            .groupBy("file_name")
            .agg(*counts, F.max("max_price").alias("max_price"))
        )

    def _take(self, lines: DataFrame, label: str) -> None:
        parsed = materialize(LISTING_CSV.parse(lines))
        file_stats = parsed.groupBy("file_name").agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("status") == ACCEPTED).alias("n_accepted"),
            F.count_if(F.col("status") == REJECTED).alias("n_rejected"),
            F.max("price_euros").alias("max_price"),
        )
        run_concurrently(
            self._spark,
            lambda: self.listings.append(LISTING_CSV.accepted(parsed), label),
            lambda: self.quarantine.append(LISTING_CSV.rejected(parsed), label),
            lambda: self._tallies.append(file_stats, label),
        )


def stream_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all CSV lines into a typed table, quarantining invalid ones, and return per-file statistics."""
    output = output or new_staging_path(spark, "stream")
    ingestor = CsvIngestor(spark, output)
    ingestor.start(
        replay_table(spark, data_dir, "csv_lines", output)
    ).awaitTermination()
    return ingestor.files()
