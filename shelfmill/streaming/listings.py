"""Streaming jobs that load listings and monitor their data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType
from pyspark.sql.streaming import StreamingQuery

from shelfmill import schemas
from shelfmill.functions.dates import utc_date
from shelfmill.functions.numbers import is_missing
from shelfmill.plans.cleaning import DEFAULT_BOUNDS, Bounds, CleaningRules
from shelfmill.plans.loads import load_listings
from shelfmill.plans.spelling import MAX_COMPANY_DISTANCE
from shelfmill.plans.star import StarStore
from shelfmill.runtime import new_staging_path
from shelfmill.sources.versioned import Table
from shelfmill.streaming.batches import MicroBatch, replay_table, start_foreach_batch

_DAILY_QUALITY_SCHEMA = schemas.columns(
    listed_on=DateType(),
    n_rows=schemas.LONG,
    n_invalid_company=schemas.LONG,
    n_missing_price=schemas.LONG,
    n_price_outliers=schemas.LONG,
    avg_price=schemas.DOUBLE,
)


def get_listing_store(spark: SparkSession, output: str) -> StarStore:
    """Return the store written by `start_load`. Laptops are versioned by row_no, so late data can't overwrite them."""
    return StarStore(spark, output, schemas.columns(row_no=schemas.LONG))


def start_load(
    feed: DataFrame, rules: CleaningRules, output: str, every: str | None = None
) -> StreamingQuery:
    """Clean, transform and upsert each batch of raw listings into the star schema at `output`."""
    store = get_listing_store(feed.sparkSession, output)
    store.create()

    def load_batch(batch: MicroBatch) -> None:
        load_listings(batch.rows, rules, store, batch.label)

    return start_foreach_batch(
        feed.select(schemas.NUMBERED_LISTING.names), output, load_batch, every
    )


def compute_daily_quality(feed: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count invalid companies, missing prices and price outliers per UTC day, for streaming or batch input."""
    price = F.col("price_euros")
    price_in_range = rules.bounds.conditions()["price"]
    price_missing = is_missing(feed.schema["price_euros"])
    return (
        rules.companies.with_listed(feed, "company", "is_valid")
        .groupBy(utc_date("listed_at").alias("listed_on"))
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_if("is_valid")).alias("n_invalid_company"),
            F.count_if(price_missing).alias("n_missing_price"),
            F.count_if(~price_missing & ~price_in_range).alias("n_price_outliers"),
            F.avg(F.when(price_in_range, price)).alias("avg_price"),
        )
    )


def daily_quality(spark: SparkSession, output: str) -> Table:
    """Return the table written by `start_daily_quality`."""
    return Table(spark, f"{output}/daily_quality", _DAILY_QUALITY_SCHEMA)


def start_daily_quality(
    feed: DataFrame, rules: CleaningRules, output: str, every: str | None = None
) -> StreamingQuery:
    """Publish `compute_daily_quality` after every batch. State is only one row per day, so it is never evicted."""
    metrics_table = daily_quality(feed.sparkSession, output)
    metrics = compute_daily_quality(feed, rules)
    return start_foreach_batch(
        metrics,
        output,
        lambda batch: metrics_table.replace(batch.rows),
        every,
        mode="complete",
    )


def stream_feed_to_star(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Stream the whole feed into an empty star schema and return the denormalized laptop rows."""
    output = output or new_staging_path(spark, "stream")
    feed = replay_table(spark, data_dir, "laptop_feed", output)
    start_load(
        feed, CleaningRules.read(spark, data_dir, max_distance, bounds), output
    ).awaitTermination()
    return get_listing_store(spark, output).read().detail()


def stream_daily_feed_quality(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Stream the whole feed and return the final daily data quality metrics."""
    output = output or new_staging_path(spark, "stream")
    feed = replay_table(spark, data_dir, "laptop_feed", output)
    start_daily_quality(
        feed, CleaningRules.read(spark, data_dir, max_distance, bounds), output
    ).awaitTermination()
    return daily_quality(spark, output).read()
