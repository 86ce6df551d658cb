"""Price analyses over the stored star schema."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmill.functions.text import UNKNOWN
from shelfmill.operators.joins import Lookup, star_join
from shelfmill.operators.ordering import (
    SortedRows,
    build_rank_lookup,
    sum_after,
    sum_before,
    top_n_per_group,
)
from shelfmill.operators.quantiles import flag_median_rows, median
from shelfmill.plans.star import CPU, DETAIL_COLUMNS, GPU, Star
from shelfmill.plans.transform import explode_drives
from shelfmill.runtime import materialize
from shelfmill.sources.tables import read_table


def _price_desc_order() -> list[Column]:
    return [F.desc("price"), F.asc("laptop_id")]


def average_price(laptops: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Return the average price per value of `group_col`, highest first."""
    return (
        laptops.groupBy(group_col)
        .agg(F.avg("price").alias(output_col))
        .orderBy(F.desc(output_col), group_col)
    )


def get_most_expensive(star: Star, n: int = 10) -> DataFrame:
    """Return the `n` most expensive laptops with all detail columns, breaking ties by lowest id."""
    return top_n_per_group(star.detail(), _price_desc_order(), n).select(
        "place", *DETAIL_COLUMNS
    )


def get_cheapest(star: Star, n: int = 10) -> DataFrame:
    """Return the `n` cheapest laptops with all detail columns, breaking ties by lowest id."""
    return top_n_per_group(star.detail(), ["price", "laptop_id"], n).select(
        "place", *DETAIL_COLUMNS
    )


def rank_within_company(star: Star) -> DataFrame:
    """Return every laptop's detail columns and price_rank within its company, sorted by company and rank.

    The data is skewed to a few companies, so ranks are computed on distinct prices instead of a per-company window.
    """
    rank_lookup = build_rank_lookup(
        star.detail(), "price", "price_rank", by=["company"]
    )
    # Join dimension attributes last, so a salted rank join neither shuffles them nor looks them up for its sample.
    ranked = star.with_parts(
        rank_lookup.join(star.laptops, ["company", "price"], "inner")
    )
    return ranked.select(*DETAIL_COLUMNS, "price_rank").orderBy(
        "company", "price_rank", "laptop_id"
    )


def get_most_expensive_per_company(
    star: Star, n: int = 10, company: str | None = None
) -> DataFrame:
    """Return the `n` most expensive laptops per company, or for `company`, with details, price_rank and place."""
    return _get_top_n_per_company(star, F.desc("price"), n, company)


def get_cheapest_per_company(
    star: Star, n: int = 10, company: str | None = None
) -> DataFrame:
    """Like `get_most_expensive_per_company`, but with price_rank and place in ascending price order."""
    return _get_top_n_per_company(star, F.asc("price"), n, company)


def _get_top_n_per_company(
    star: Star, price_order: Column, n: int, company: str | None
) -> DataFrame:
    detail = (
        star.detail()
        if company is None
        else star.detail().filter(F.col("company") == company)
    )
    top_n = top_n_per_group(detail, [price_order, "laptop_id"], n, by=["company"])
    # Any row that outranks one of a company's top n is also in the top n, so only these rows need ranking.
    price_rank = (
        F.rank().over(Window.partitionBy("company").orderBy(price_order)).cast("long")
    )
    return top_n.select(*DETAIL_COLUMNS, price_rank.alias("price_rank"), "place")


def get_flagships(star: Star, n: int = 15) -> DataFrame:
    """Return the `n` most expensive flagships, i.e. laptops with their company's highest price."""
    candidates = (
        get_most_expensive_per_company(star, n)
        .filter(F.col("price_rank") == 1)
        .select(DETAIL_COLUMNS)
    )
    return top_n_per_group(candidates, _price_desc_order(), n).select(
        "place", *DETAIL_COLUMNS
    )


def company_summary(star: Star) -> DataFrame:
    """Return each company's laptop count, average, minimum and maximum price, and most expensive laptop."""
    metrics = star.laptops.groupBy("company").agg(
        F.count("*").alias("n_laptops"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    cols = ("product", "type_name", "cpu_model", "gpu_model", "screen_size")
    flagship = get_most_expensive_per_company(star, 1).select(
        "company", F.col("laptop_id").alias("flagship_id"), *cols
    )
    return metrics.join(flagship, "company")


def summarize_type_mix(laptops: DataFrame) -> DataFrame:
    """Count laptops per company and type (total, at the company's top price, in its top decile) and average prices."""
    counts = materialize(
        laptops.groupBy("company", "type_name", "price").agg(F.count("*").alias("n"))
    )
    price, n = F.col("price"), F.col("n")

    levels = SortedRows.of(
        counts.groupBy("company", "price").agg(F.sum(n).alias("n")),
        ["company", F.desc("price")],
    )
    running = levels.with_running(
        ["company"], dearer=sum_before(n), cheaper=sum_after(n)
    ).rows
    top_decile = 10 * F.col("dearer") < F.col("dearer") + n + F.col("cheaper")
    cutoffs = (
        running.filter(top_decile)
        .groupBy("company")
        .agg(F.max(price).alias("top"), F.min(price).alias("tenth"))
    )

    mean_price = F.sum(price * n) / F.sum(n)
    type_mix = (
        Lookup.of(cutoffs)
        .join(counts, ["company"], "inner")
        .groupBy("company", "type_name")
        .agg(
            F.sum(n).alias("n_laptops"),
            F.sum(F.when(price == F.col("top"), n).otherwise(0)).alias("n_flagships"),
            F.sum(F.when(price >= F.col("tenth"), n).otherwise(0)).alias("n_top_tenth"),
            mean_price.alias("avg_price"),
        )
    )
    type_averages = counts.groupBy("type_name").agg(mean_price.alias("type_avg_price"))
    return type_mix.join(type_averages, "type_name").select(
        *type_mix.columns, "type_avg_price"
    )


def summarize_prices_by_component(star: Star) -> DataFrame:
    """Return the laptop count, average price and exact median price per CPU brand, CPU speed and GPU brand."""
    group_cols = ["cpu_brand", "cpu_speed", "gpu_brand"]
    joined = star_join(
        star.laptops,
        {dimension.id: star.dimensions[dimension] for dimension in (CPU, GPU)},
    )
    counts = joined.groupBy(*group_cols, "price").agg(F.count("*").alias("n"))
    return (
        flag_median_rows(counts, group_cols, "price", "n")
        .groupBy(group_cols)
        .agg(
            F.sum("n").alias("n_laptops"),
            (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("avg_price"),
            median("price").alias("median_price"),
        )
    )


def summarize_prices_by_storage(laptops: DataFrame) -> DataFrame:
    """Return the laptop count, average capacity and average price per drive type combination, e.g. 'Disk + NVMe'.

    Each distinct storage string is parsed once. An unparseable drive gets the type 'Unknown' and
    adds nothing to the capacity.
    """
    storage_totals = laptops.groupBy("memory").agg(
        F.count("*").alias("n"), F.sum("price").alias("total_price")
    )
    storage_configs = (
        explode_drives(storage_totals)
        .groupBy(storage_totals.columns)
        .agg(
            F.array_join(
                F.sort_array(F.collect_set(F.coalesce("kind", F.lit(UNKNOWN)))), " + "
            ).alias("storage"),
            F.zeroifnull(F.sum("size_gb")).alias("capacity_gb"),
        )
    )
    return storage_configs.groupBy("storage").agg(
        F.sum("n").alias("n_laptops"),
        (F.sum(F.col("capacity_gb") * F.col("n")) / F.sum("n")).alias(
            "avg_capacity_gb"
        ),
        (F.sum("total_price") / F.sum("n")).alias("avg_price"),
    )


def avg_price_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price of stored laptops per company, highest first."""
    return average_price(
        read_table(spark, data_dir, "stored_laptops"), "company", "avg_price_by_company"
    )


def avg_price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price of stored laptops per type, highest first."""
    return average_price(
        read_table(spark, data_dir, "stored_laptops"), "type_name", "avg_price_by_type"
    )


def most_expensive_laptops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive stored laptops with all detail columns."""
    return get_most_expensive(Star.read(spark, data_dir))


def cheapest_laptops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest stored laptops with all detail columns."""
    return get_cheapest(Star.read(spark, data_dir))


def price_rank_in_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every stored laptop by price within its company."""
    return rank_within_company(Star.read(spark, data_dir))


def top_ten_per_company(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Return the ten most expensive stored laptops per company, or only for `company` if given."""
    return get_most_expensive_per_company(Star.read(spark, data_dir), company=company)


def cheapest_ten_per_company(
    spark: SparkSession, data_dir: str, company: str | None = None
) -> DataFrame:
    """Return the ten cheapest stored laptops per company, or only for `company` if given."""
    return get_cheapest_per_company(Star.read(spark, data_dir), company=company)


def company_flagships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen most expensive laptops among those with their company's highest price."""
    return get_flagships(Star.read(spark, data_dir))


def top_priced_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's highest-priced laptops by type."""
    return summarize_type_mix(read_table(spark, data_dir, "stored_laptops"))


def component_brand_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored prices by CPU brand, CPU speed and GPU brand."""
    return summarize_prices_by_component(Star.read(spark, data_dir))


def storage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored prices and capacities by drive type combination."""
    return summarize_prices_by_storage(read_table(spark, data_dir, "stored_laptops"))
