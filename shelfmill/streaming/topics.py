"""Streaming job that maintains monthly question and view counts per tag as posts are fetched and refetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType
from pyspark.sql.streaming import StreamingQuery

from shelfmill import schemas
from shelfmill.functions.dates import utc_period_start
from shelfmill.plans.topics import get_tagged_questions
from shelfmill.runtime import new_staging_path
from shelfmill.sources.versioned import AggregateTable
from shelfmill.streaming.batches import replay_table, start_foreach_batch
from shelfmill.streaming.totals import add_to_totals, build_changelog

_POPULARITY_SCHEMA = schemas.columns(
    tag=schemas.TEXT,
    month_start=DateType(),
    n_questions=schemas.LONG,
    total_views=schemas.LONG,
)


def tag_popularity(spark: SparkSession, output: str) -> AggregateTable:
    """Return the table written by `start_tag_popularity`: tag, month_start, n_questions and total_views."""
    return AggregateTable(
        spark, f"{output}/tag_popularity", _POPULARITY_SCHEMA, ["tag", "month_start"]
    )


def start_tag_popularity(
    posts: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Update the tag totals after every batch. A newer version of a post retracts the previous one's contribution."""
    totals = tag_popularity(posts.sparkSession, output)
    totals.create()
    posts_with_month = posts.withColumn(
        "month_start", utc_period_start("created_at", "month")
    )
    value_cols = ["post_type", "tags", "view_count", "month_start"]
    changelog = build_changelog(
        posts_with_month, "post_id", [F.unix_micros("fetched_at")], value_cols
    )
    return start_foreach_batch(
        changelog,
        output,
        lambda batch: add_to_totals(totals, _compute_tag_deltas(batch.rows), batch),
        every,
    )


def _compute_tag_deltas(posts: DataFrame) -> DataFrame:
    return get_tagged_questions(posts).select(
        F.explode("tags").alias("tag"),
        "month_start",
        F.col("sign").alias("n_questions"),
        (F.col("sign") * F.zeroifnull("view_count")).alias("total_views"),
    )


def stream_tag_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all fetched posts and return the final question and view counts per tag and month."""
    output = output or new_staging_path(spark, "stream")
    start_tag_popularity(
        replay_table(spark, data_dir, "posts", output), output
    ).awaitTermination()
    return tag_popularity(spark, output).read()
