"""Synthetic requests at any volume, for load testing the inventory job before it receives real traffic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.functions.randomness import KeyedRandom
from shelfmill.operators.ordering import with_row_number
from shelfmill.plans.inventory import REQUEST_KINDS, Inventory
from shelfmill.sources.tables import read_table

SEED = 42
REQUEST_DAY = datetime(2024, 1, 1, tzinfo=UTC)


def generate_requests(
    stock: DataFrame, per_row: int, seed: int = SEED, in_stock_ratio: float = 0.5
) -> DataFrame:
    """Generate `per_row` reproducible random requests per stock row, with each kind equally likely.

    An id lookup uses an in-stock id with probability `in_stock_ratio`, and otherwise any id in the stock's id range.
    Amounts and bounds fall within the stock's price range, and gift amounts go up to twice the maximum price.
    Request ids are consecutive from 0, and timestamps are random within `REQUEST_DAY`.
    """
    ranges = stock.agg(
        *(
            F.zeroifnull(agg_fn(name))
            for name in ("laptop_id", "price")
            for agg_fn in (F.min, F.max)
        )
    )
    min_id, max_id, min_price, max_price = ranges.first()
    rng = KeyedRandom(seed, ["request_id"])
    kind = F.col("kind")

    random_id = rng.integer("id", min_id, max_id)
    laptop_id = F.when(
        rng.chance("stocked", in_stock_ratio), F.col("laptop_id")
    ).otherwise(random_id)
    price, other_price = (
        rng.integer(salt, min_price, max_price) for salt in ("price", "other price")
    )
    gift_amount = rng.integer("gift", min_price, min(2 * max_price, 2**63 - 1))
    epoch_seconds = int(REQUEST_DAY.timestamp()) + rng.integer("time", 0, 24 * 3600 - 1)
    return (
        with_row_number(stock.select("row_no", "laptop_id"), ["row_no"], "place")
        .withColumn(
            "request_id",
            F.explode(
                F.sequence((F.col("place") - 1) * per_row, F.col("place") * per_row - 1)
            ),
        )
        .withColumn(
            "kind",
            F.lit(list(REQUEST_KINDS))[rng.integer("kind", 0, len(REQUEST_KINDS) - 1)],
        )
        .select(
            "request_id",
            "kind",
            F.when(kind == "id", laptop_id).alias("laptop_id"),
            F.when(kind.isin("price", "above"), price)
            .when(kind == "promotion", gift_amount)
            .alias("amount"),
            F.when(kind == "range", F.least(price, other_price)).alias("min_price"),
            F.when(kind == "range", F.greatest(price, other_price)).alias("max_price"),
            F.timestamp_seconds(epoch_seconds).alias("requested_at"),
        )
    )


def compute_hit_rates(inventory: Inventory, requests: DataFrame) -> DataFrame:
    """Count all requests (n_requests) and those the inventory can satisfy (n_found) by request kind."""
    responses = inventory.answer(requests)
    return responses.groupBy("kind").agg(
        F.count("*").alias("n_requests"), F.count_if("found").alias("n_found")
    )


def random_requests(
    spark: SparkSession, data_dir: str, per_row: int = 5, seed: int = SEED
) -> DataFrame:
    """Generate a reproducible batch of random requests of every kind, `per_row` for each inventory row."""
    return generate_requests(read_table(spark, data_dir, "inventory"), per_row, seed)
