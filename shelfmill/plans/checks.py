"""Read-only data quality checks for the feed, the pending changes and the store."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import schemas
from shelfmill.operators import constraints
from shelfmill.operators.dimensions import Dimension
from shelfmill.operators.joins import Lookup, null_safe_key, salted_join
from shelfmill.plans.star import MEASURES, Star
from shelfmill.sources.tables import read_listings, read_table


def reconcile_stock_with_listings(stock: DataFrame, listings: DataFrame) -> DataFrame:
    """For each stock row, return the number of listings with its id, the number that match it, and a status.

    Stock prices are whole euros, so listing prices are floored before comparison. Listings are aggregated by
    version before the join to avoid a row explosion when an id is frequent on both sides.
    """
    price = F.col("price_euros")
    truncated_price = price.try_cast("long")
    floored_price = truncated_price - (truncated_price > price).cast("int")

    candidates = Lookup.of(stock.select("laptop_id").distinct()).prefilter(
        listings, ["laptop_id"]
    )
    join_keys = _version_key(floored_price)
    version_counts = (
        candidates.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_equal"))
    )
    id_counts = candidates.groupBy("laptop_id").agg(F.count("*").alias("n_same_id"))

    keyed_stock = stock.withColumns(_version_key(F.col("price")))
    # The hint stops Spark from broadcasting the stock table, which is many times larger in memory than on disk.
    matches = salted_join(
        keyed_stock, version_counts.hint("merge"), list(join_keys), "inner"
    ).select("row_no", "n_equal")
    stock_id_counts = salted_join(
        stock.select("row_no", "laptop_id"), id_counts, ["laptop_id"]
    )
    match_counts = stock_id_counts.join(matches, "row_no", "left").fillna(0)
    status = (
        F.when(F.col("n_equal") > 0, "same")
        .when(F.col("n_same_id") > 0, "altered")
        .otherwise("absent")
    )
    return match_counts.select(
        "row_no", "laptop_id", "n_same_id", "n_equal", status.alias("status")
    )


def _version_key(price: Column) -> dict[str, Column]:
    """Build null-safe join key columns that match if and only if the id, description and `price` match.

    Spark adds a shuffle between the aggregation and the join if the key contains a double, so `inches` is cast to
    string. Distinct doubles stay distinct after the cast; adding zero normalizes -0.0 to 0.0.
    """
    inches = (F.col("inches") + 0.0).cast("string").alias("inches")
    description = (
        inches if name == "inches" else name for name in schemas.DESCRIPTION.names
    )
    return null_safe_key("version", "laptop_id", *description, price.alias("price"))


def check_dimension_health(star: Star) -> DataFrame:
    """Count the total, duplicate and unused members of each dimension, and its orphaned laptop rows."""
    foreign_keys = [dimension.id for dimension in star.dimensions]
    reference_counts = (
        star.laptops.unpivot([], foreign_keys, "foreign_key", "id")
        .groupBy("foreign_key", "id")
        .count()
    )

    def flag_duplicates(dimension: Dimension) -> DataFrame:
        member_id = F.col(dimension.id)
        members = dimension.with_first_id(star.dimensions[dimension])
        is_duplicate = (member_id != F.col("first_id")).alias("is_duplicate")
        return members.select(
            F.lit(dimension.id).alias("foreign_key"),
            member_id.alias("id"),
            is_duplicate,
        )

    all_members = reduce(DataFrame.union, map(flag_duplicates, star.dimensions))
    return (
        all_members.join(reference_counts, ["foreign_key", "id"], "full")
        .groupBy("foreign_key")
        .agg(
            F.count("is_duplicate").alias("n_members"),
            F.count_if("is_duplicate").alias("n_duplicates"),
            F.count_if(F.isnull("count")).alias("n_unused"),
            F.sum(F.when(F.isnull("is_duplicate"), F.col("count")).otherwise(0)).alias(
                "n_orphaned_laptops"
            ),
        )
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations on the feed's laptop_id, distinguishing duplicates from conflicting versions."""
    return constraints.find_key_violations(
        read_listings(spark, data_dir), "laptop_id", "row_no"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all null or non-finite values in the pending changes."""
    changes = read_table(spark, data_dir, "laptop_changes")
    missing = constraints.find_missing_values(
        changes, schemas.LAPTOP.names, MEASURES, keep=["change_id", "laptop_id"]
    )
    return missing.select("change_id", "column_name", "laptop_id", "problem").distinct()


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPU, GPU and screen ids in the pending changes that have no matching dimension row."""
    changes = read_table(spark, data_dir, "laptop_changes")
    orphans = constraints.find_foreign_key_violations(
        changes, Star.read(spark, data_dir).parents, keep=["change_id", "laptop_id"]
    )
    return (
        orphans.distinct()
        .groupBy("column_name", "missing_id")
        .agg(
            F.count("*").alias("n_changes"),
            F.count_distinct("laptop_id").alias("n_laptops"),
            F.min("change_id").alias("first_change_id"),
        )
    )


def check_originals_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each row of the clean stock file is present and unchanged in the raw feed."""
    return reconcile_stock_with_listings(
        read_table(spark, data_dir, "inventory"), read_listings(spark, data_dir)
    )


def audit_stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored star schema for duplicate or unused dimension members and orphaned laptop rows."""
    return check_dimension_health(Star.read(spark, data_dir))
