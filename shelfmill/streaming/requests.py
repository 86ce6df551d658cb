"""Streaming job that answers each inventory request exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from pyspark.sql.streaming import StreamingQuery

from shelfmill import schemas
from shelfmill.operators.reshaping import create_empty_df
from shelfmill.plans.inventory import Inventory
from shelfmill.runtime import new_staging_path, materialize
from shelfmill.sources.versioned import Table
from shelfmill.streaming.batches import MicroBatch, replay_table, start_foreach_batch

_ANSWER_SCHEMA = schemas.columns(
    request_id=schemas.LONG,
    kind=schemas.TEXT,
    found=BooleanType(),
    first_id=schemas.LONG,
    last_id=schemas.LONG,
)


def get_answer_log(spark: SparkSession, output: str) -> Table:
    """Return the table that `start_answering` appends to."""
    return Table(spark, f"{output}/answers", _ANSWER_SCHEMA)


def start_answering(
    requests: DataFrame, inventory: Inventory, output: str, every: str | None = None
) -> StreamingQuery:
    """Append the answer to every new request to the log. The inventory is read once, and its `ids` are persisted.

    Retries can arrive arbitrarily late, so the deduplication state never expires. An aggregation is used instead of
    `dropDuplicates` because it combines duplicates of a heavily retried request before the shuffle.
    """
    spark = requests.sparkSession
    answer_log = get_answer_log(spark, output)
    inventory.ids.persist()
    # All rows in a batch get the batch timestamp, which is stable across retries.
    timestamped = requests.drop("requested_at").withColumn(
        "seen_at", F.current_timestamp()
    )
    deduplicated = timestamped.groupBy(timestamped.drop("seen_at").columns).agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    )

    def answer_batch(batch: MicroBatch) -> None:
        new_requests = materialize(batch.rows.filter("is_new"))
        # Spark runs stateful queries in a cloned session with AQE disabled, so even a tiny shuffle uses every shuffle
        # partition. A union inherits the session of its left side, which moves these rows to the caller's session.
        new_requests = create_empty_df(spark, new_requests.schema).unionByName(
            new_requests
        )
        # The log only contains answers that are missing from the state store if the checkpoint was lost.
        prior_answers = answer_log.read(before=batch._replace(number=0).label)
        answer_log.append(
            inventory.answer(new_requests).join(
                prior_answers, "request_id", "left_anti"
            ),
            batch.label,
        )

    return start_foreach_batch(deduplicated, output, answer_batch, every, mode="update")


def stream_answer_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all requests and return the answer log."""
    output = output or new_staging_path(spark, "stream")
    requests = replay_table(spark, data_dir, "lookup_requests", output)
    inventory = Inventory.read(spark, data_dir)
    try:
        start_answering(requests, inventory, output).awaitTermination()
    finally:
        inventory.ids.unpersist()
    return get_answer_log(spark, output).read()
