"""Streaming CDC jobs that maintain the laptop table and the average price per company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.streaming import StreamingQuery

from shelfmill import schemas
from shelfmill.plans.changes import (
    CHANGE_VERSION_SCHEMA,
    validate_changes,
    get_latest_changes,
)
from shelfmill.plans.star import Star, StarStore
from shelfmill.runtime import run_concurrently, new_staging_path
from shelfmill.sources.versioned import Quarantine, AggregateTable, Table
from shelfmill.streaming.batches import (
    MicroBatch,
    read_parquet_stream,
    replay_table,
    start_foreach_batch,
)
from shelfmill.streaming.totals import add_to_totals, build_changelog

_LAPTOP_PRICE_SCHEMA = schemas.columns(
    laptop_id=schemas.LONG, company=schemas.TEXT, price=schemas.DOUBLE
)
_PRICE_SUM_SCHEMA = schemas.columns(
    company=schemas.TEXT,
    outsize_price=schemas.DOUBLE,
    n_laptops=schemas.LONG,
    total=DecimalType(38, 2),
)


def get_cdc_store(spark: SparkSession, output: str) -> StarStore:
    """Return the store written by `start_upserts`. Laptops are versioned, so stale changes can't overwrite them."""
    return StarStore(spark, output, CHANGE_VERSION_SCHEMA)


def start_upserts(
    changes: DataFrame, initial: Star, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of changes into a copy of `initial` at `output`, quarantining invalid changes."""
    spark = changes.sparkSession
    store = get_cdc_store(spark, output)
    quarantine = Quarantine(spark, output, "changes")
    store.create(initial)

    def upsert_batch(batch: MicroBatch) -> None:
        accepted, rejected = validate_changes(batch.rows, initial)
        run_concurrently(
            spark,
            lambda: store.laptops.upsert(get_latest_changes(accepted), batch.label),
            lambda: quarantine.append(rejected, batch.label),
        )

    return start_foreach_batch(changes, output, upsert_batch, every)


def company_prices(spark: SparkSession, output: str) -> Table:
    """Return the table written by `start_company_prices`: company, n_laptops and avg_price."""
    return Table(spark, f"{output}/company_prices")


def start_company_prices(
    changes: DataFrame, initial: Star, output: str, every: str | None = None
) -> StreamingQuery:
    """Publish each company's laptop count and average price after every batch, retracting superseded prices."""
    spark = changes.sparkSession
    sums = AggregateTable(
        spark, f"{output}/price_sums", _PRICE_SUM_SCHEMA, ["company", "outsize_price"]
    )
    averages = company_prices(spark, output)
    snapshot = Table(spark, f"{output}/initial_prices", _LAPTOP_PRICE_SCHEMA)
    run_concurrently(
        spark,
        lambda: snapshot.create(initial.laptops),
        lambda: averages.create(
            _compute_average_prices(
                _price_amounts(initial.laptops.withColumn("sign", F.lit(1)))
            )
        ),
    )
    # The initial snapshot seeds the state in the first batch. Its rows have no version, so any change supersedes them.
    seed = read_parquet_stream(spark, snapshot.folders()[0], _LAPTOP_PRICE_SCHEMA)
    accepted, _ = validate_changes(changes, initial)
    records = accepted.withColumn("price", F.round("price", 2)).unionByName(
        seed, allowMissingColumns=True
    )
    changelog = build_changelog(
        records,
        "laptop_id",
        [F.unix_micros("changed_at"), F.col("change_id")],
        ["company", "price"],
    )

    def publish_averages(batch: MicroBatch) -> None:
        add_to_totals(sums, _price_amounts(batch.rows), batch)
        averages.replace(_compute_average_prices(sums.read()), batch.label)

    return start_foreach_batch(changelog, output, publish_averages, every)


def _price_amounts(changelog: DataFrame) -> DataFrame:
    """Return signed counts and exact decimal prices. Prices that overflow are counted in their own groups instead."""
    signed_price = (F.col("sign") * F.col("price")).try_cast("decimal(18,2)")
    overflow_price = F.when(signed_price.isNull(), F.col("price")).alias(
        "outsize_price"
    )
    total = signed_price.cast("decimal(38,2)").alias("total")
    return changelog.select(
        "company", overflow_price, F.col("sign").alias("n_laptops"), total
    )


def _compute_average_prices(sums: DataFrame) -> DataFrame:
    total = F.coalesce(
        F.col("outsize_price") * F.col("n_laptops"), F.col("total").cast("double")
    )
    n_laptops = F.sum("n_laptops")
    return sums.groupBy("company").agg(
        n_laptops.alias("n_laptops"), (F.sum(total) / n_laptops).alias("avg_price")
    )


def stream_upsert_laptops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all changes into a copy of the laptop table and return it with each row's last change ID."""
    output = output or new_staging_path(spark, "stream")
    changes = replay_table(spark, data_dir, "laptop_changes", output)
    start_upserts(changes, Star.read(spark, data_dir), output).awaitTermination()
    laptops = get_cdc_store(spark, output).laptops.read()
    return laptops.select(
        *schemas.LAPTOP.names, F.col("change_id").alias("last_change_id")
    )


def stream_company_avg_price(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all changes and return each company's final laptop count and average price."""
    output = output or new_staging_path(spark, "stream")
    changes = replay_table(spark, data_dir, "laptop_changes", output)
    start_company_prices(changes, Star.read(spark, data_dir), output).awaitTermination()
    return company_prices(spark, output).read()
