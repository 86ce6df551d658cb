"""Exploratory analysis of the raw feed: profiling, approximate statistics, sampling and search."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.functions.numbers import is_finite
from shelfmill.functions.text import split_first_word
from shelfmill.operators import profiling, sampling, sketches
from shelfmill.operators.cleaning import filter_by_terms
from shelfmill.operators.ordering import top_n_per_group
from shelfmill.plans.cleaning import DEFAULT_BOUNDS
from shelfmill.plans.reports import write_report
from shelfmill.runtime import new_staging_path
from shelfmill.sources.tables import read_listings, read_table

SEED = 42
COMPONENT_TERMS = {
    "has_full_hd": ("screen_resolution", "Full HD"),
    "has_marvok": ("cpu", "Marvok"),
    "has_zelqor": ("cpu", "Zelqor"),
}


def count_configurations_per_product(listings: DataFrame) -> DataFrame:
    """Count the distinct laptops, CPUs and configurations for each product that appears in multiple rows."""
    with_product = listings.filter(F.isnotnull("product"))
    config_counts = with_product.groupBy(
        "product", "cpu", "screen_resolution", "ram", "memory", "gpu", "opsys"
    ).count()
    per_product = config_counts.groupBy("product").agg(
        F.sum("count").alias("n_rows"),
        F.count_distinct("cpu").alias("n_cpus"),
        F.count("*").alias("n_configurations"),
        F.max("count").alias("largest_configuration"),
    )
    laptop_counts = with_product.groupBy("product").agg(
        F.count_distinct("laptop_id").alias("n_laptops")
    )
    repeated = per_product.filter(F.col("n_rows") > 1).join(laptop_counts, "product")
    return repeated.select(
        "product",
        "n_rows",
        "n_laptops",
        "n_cpus",
        "n_configurations",
        "largest_configuration",
    )


def profile_laptop_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rows and missing, distinct and duplicate values per raw column. The written report adds data types."""
    profile = profiling.profile(
        read_listings(spark, data_dir, spread=True).drop("row_no")
    )
    return write_report(
        profile, output or new_staging_path(spark, "profile"), "profile"
    ).drop("column_type")


def describe_feed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, minimum and maximum of screen size and price."""
    return profiling.describe_numeric_columns(
        read_listings(spark, data_dir), ["inches", "price_euros"]
    )


def category_value_counts(
    spark: SparkSession, data_dir: str, top_companies: int = 30
) -> DataFrame:
    """Count listings for the most frequent companies and for every operating system and product."""
    counts = profiling.value_counts(
        read_listings(spark, data_dir), ["company", "opsys", "product"]
    )
    return counts.filter(
        (F.col("column_name") != "company") | (F.col("place") <= top_companies)
    )


def product_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether repeated product names are true duplicates or different configurations of one model."""
    return count_configurations_per_product(read_listings(spark, data_dir))


def repeated_product_examples(
    spark: SparkSession, data_dir: str, n_products: int = 4, n_examples: int = 5
) -> DataFrame:
    """Return the first in-bounds listings of the most frequent products, to compare configurations manually."""
    listings = read_listings(spark, data_dir).filter(
        DEFAULT_BOUNDS.is_plausible() & F.isnotnull("product")
    )
    counts = listings.groupBy("product").agg(F.count("*").alias("n_listings"))
    top_products = F.broadcast(
        counts.orderBy(F.desc("n_listings"), "product").limit(n_products)
    )
    examples = top_n_per_group(
        listings.join(top_products, "product"), ["row_no"], n_examples, by=["product"]
    )
    return examples.select(*listings.columns, "n_listings", "place")


def gpu_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings and distinct GPU strings per brand, to verify how the gpu column is parsed."""
    counts = (
        read_listings(spark, data_dir).filter(F.isnotnull("gpu")).groupBy("gpu").count()
    )
    brand, _ = split_first_word(F.col("gpu"))
    return counts.groupBy(brand.alias("gpu_brand")).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_texts")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return sketches.distinct_counts(read_listings(spark, data_dir).drop("row_no"))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent products in the feed (heavy hitters) with estimated counts."""
    return sketches.frequent_values(
        read_listings(spark, data_dir), "product", min_share
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per laptop type, for choosing outlier bounds."""
    priced_listings = read_listings(spark, data_dir).filter(
        F.isnotnull("type_name") & is_finite(F.col("price_euros"))
    )
    estimates = sketches.percentiles(
        priced_listings, ["type_name"], "price_euros", [1, 25, 50, 75, 99]
    )
    return estimates.withColumnsRenamed(
        {"n_values": "n_prices", "approx_value": "approx_price"}
    )


def sample_fixed_size(
    spark: SparkSession, data_dir: str, size: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of exactly `size` listings, for testing cleaning rules."""
    return sampling.sample_n_rows(
        read_listings(spark, data_dir), ["row_no"], size, seed
    )


def sample_tenth(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return a reproducible 10% random sample of the listings."""
    return sampling.sample_fraction(
        read_listings(spark, data_dir), ["row_no"], 0.1, seed
    )


def rows_after_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip the leading rows of the feed, using the inventory table's row count as the offset."""
    offset = read_table(spark, data_dir, "inventory").count()
    return sampling.skip_rows(read_listings(spark, data_dir), "row_no", offset)


def search_components(
    spark: SparkSession,
    data_dir: str,
    terms: Mapping[str, tuple[str, str]] = COMPONENT_TERMS,
) -> DataFrame:
    """Return the listings that contain any search term. `terms` maps each flag name to a (column, term) pair."""
    search_cols = dict.fromkeys(column for column, _ in terms.values())
    return filter_by_terms(
        read_listings(spark, data_dir).select("row_no", "laptop_id", *search_cols),
        terms,
    )
