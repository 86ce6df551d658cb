"""Cleaning job: correct company names and drop listings with implausible measurements."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.functions import units
from shelfmill.functions.logic import all_of, holds
from shelfmill.functions.numbers import exceeds, is_finite
from shelfmill.functions.text import UNKNOWN
from shelfmill.operators.cleaning import drop_missing, fill_missing
from shelfmill.operators.joins import null_safe_key, salted_join
from shelfmill.operators.profiling import quality_report
from shelfmill.operators.quantiles import trim_outliers
from shelfmill.operators.vocabulary import Vocabulary
from shelfmill.plans.reports import write_report
from shelfmill.plans.spelling import MAX_COMPANY_DISTANCE, valid_companies
from shelfmill.runtime import run_concurrently, new_staging_path
from shelfmill.sources.tables import read_listings, read_table
from shelfmill.sources.versioned import publish

# Listings with null RAM or weight are kept, and the missing value defaults to zero.
ZERO_MEASURES = {"ram": "0GB", "weight": "0kg"}
TEXT_COLUMNS = (
    "company",
    "product",
    "type_name",
    "screen_resolution",
    "cpu",
    "memory",
    "gpu",
    "opsys",
)
# The columns that `standardize_listings` rewrites.
STANDARDIZED_COLUMNS = ("company", "ram", "weight")


def _measure_or_zero(measure: str) -> Column:
    return F.coalesce(measure, F.lit(ZERO_MEASURES[measure]))


@dataclass(frozen=True)
class Bounds:
    """Plausible ranges for laptop measurements and price. All bounds are inclusive."""

    max_inches: float = 20
    max_weight_kg: float = 8
    max_ram_gb: int = 128
    ram_step_gb: int = 4
    min_price: float = 50
    max_price: float = 150_000

    def conditions(self) -> dict[str, Column]:
        """Return the validation condition for each measurement. Unparseable strings and null or NaN numbers fail."""
        ram_gb = units.ram_gb(_measure_or_zero("ram"))
        return {
            "inches": F.col("inches") <= self.max_inches,
            "price": F.col("price_euros").between(self.min_price, self.max_price),
            "ram": (ram_gb <= self.max_ram_gb) & (ram_gb % self.ram_step_gb == 0),
            "weight": units.weight_kg(_measure_or_zero("weight")) <= self.max_weight_kg,
        }

    def is_plausible(self) -> Column:
        """Return a predicate that is true for listings within all bounds, and false or null otherwise."""
        return all_of(self.conditions().values())

    def faults(self) -> dict[str, Column]:
        """Return the non-null violation flags bad_inches, bad_price, bad_ram and bad_weight."""
        return {
            f"bad_{name}": ~holds(condition)
            for name, condition in self.conditions().items()
        }


DEFAULT_BOUNDS = Bounds()
MAINSTREAM_BOUNDS = Bounds(max_inches=17, max_price=5_000)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning configuration: valid company names, maximum edit distance for corrections, and plausibility bounds."""

    companies: Vocabulary
    max_distance: int = MAX_COMPANY_DISTANCE
    bounds: Bounds = DEFAULT_BOUNDS

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        max_distance: int = MAX_COMPANY_DISTANCE,
        bounds: Bounds = DEFAULT_BOUNDS,
    ) -> "CleaningRules":
        """Create rules using the valid company names from the input tables."""
        return cls(valid_companies(spark, data_dir), max_distance, bounds)


def standardize_listings(valid_listings: DataFrame, rules: CleaningRules) -> DataFrame:
    """Correct company names and normalize RAM and weight formats for listings that passed the bounds checks."""
    matched = rules.companies.with_nearest(
        valid_listings, "company", rules.max_distance, "nearest_company"
    )
    ram = units.strip_unit(_measure_or_zero("ram"), units.RAM_UNIT).try_cast("int")
    weight = units.tidy_decimal(
        units.strip_unit(_measure_or_zero("weight"), units.WEIGHT_UNIT)
    )
    standardized_columns = {
        "company": F.coalesce("nearest_company", "company"),
        "ram": units.append_unit(ram, units.RAM_UNIT),
        "weight": units.append_unit(weight, units.WEIGHT_UNIT),
    }
    return matched.withColumns(standardized_columns).select(valid_listings.columns)


def clean(listings: DataFrame, rules: CleaningRules) -> DataFrame:
    """Filter out implausible listings and standardize the rest.

    With a small company list this is just a filter and a projection: there is no shuffle, and the size and
    price predicates are pushed down to the scan.
    """
    return standardize_listings(listings.filter(rules.bounds.is_plausible()), rules)


def run_cleaning(listings: DataFrame, rules: CleaningRules, output: str) -> DataFrame:
    """Write the cleaned listings, and report before/after row counts and remaining data quality issues."""
    cleaned = publish(clean(listings, rules), f"{output}/cleaned")
    count_before = listings.agg(
        F.lit("before").alias("stage"), F.count("*").alias("n_rows")
    )
    count_after = cleaned.agg(F.lit("after"), F.count("*"))
    run_concurrently(
        listings.sparkSession,
        lambda: write_report(count_before.union(count_after), output, "row_counts"),
        lambda: write_report(
            quality_report(cleaned, ["laptop_id", "product"]), output, "quality_after"
        ),
    )
    return cleaned


def outliers(listings: DataFrame, bounds: Bounds) -> DataFrame:
    """Return the listings that `clean` drops, with a violation flag for each rule."""
    return listings.filter(~holds(bounds.is_plausible())).withColumns(bounds.faults())


def trace_error_copies(listings: DataFrame, bounds: Bounds) -> DataFrame:
    """Match listings above the maximum size or price to same-configuration listings with a valid size and price."""
    conditions = bounds.conditions()
    join_keys = null_safe_key(
        "build", *(name for name in TEXT_COLUMNS if name != "company")
    )
    keyed_listings = listings.withColumns(join_keys)
    originals = (
        keyed_listings.filter(conditions["inches"] & conditions["price"])
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_originals"),
            F.min("row_no").alias("original_row_no"),
            F.min_by("laptop_id", "row_no").alias("original_laptop_id"),
        )
    )
    is_outlier = exceeds(F.col("inches"), bounds.max_inches) | exceeds(
        F.col("price_euros"), bounds.max_price
    )
    outlier_listings = keyed_listings.filter(is_outlier).select(
        "row_no", "laptop_id", *join_keys
    )
    return (
        salted_join(outlier_listings, originals, list(join_keys))
        .drop(*join_keys)
        .fillna({"n_originals": 0})
    )


def compute_price_bounds_per_type(
    listings: DataFrame, max_deviations: float = 6
) -> DataFrame:
    """Compute each laptop type's price range, iteratively trimming prices far from the median until none remain."""
    price = F.col("price_euros")
    priced = listings.filter(F.isnotnull("type_name") & is_finite(price) & (price > 0))
    # Scale to units of 128 cents: finite prices can't overflow, and dividing by a power of two loses no precision.
    cents = F.rint(F.round(price, 2) * 100)
    units_per_euro = 100 / 128
    scaled_price = F.when(is_finite(cents), cents / 128).otherwise(
        price * units_per_euro
    )
    trimmed = trim_outliers(
        priced.select("type_name", scaled_price.alias("amount")),
        "type_name",
        "amount",
        max_deviations,
    )
    euro_columns = (
        (F.col(name) / units_per_euro).alias(f"{name}_price")
        for name in ("low", "median", "high")
    )
    return trimmed.select(
        "type_name",
        "n_kept",
        "n_removed",
        *euro_columns,
        F.col("n_passes").alias("n_rounds"),
    )


def clean_laptop_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Clean the feed by correcting misspelled company names and dropping implausible listings."""
    rules = CleaningRules.read(spark, data_dir, max_distance, bounds)
    return run_cleaning(
        read_listings(spark, data_dir, spread=True),
        rules,
        output or new_staging_path(spark, "cleaning"),
    )


def quarantine_outliers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Quarantine implausible listings with all their columns, and return the rules each one violates."""
    invalid_listings = outliers(read_table(spark, data_dir, "laptop_feed"), bounds)
    quarantined = publish(
        invalid_listings,
        f"{output or new_staging_path(spark, 'outliers')}/quarantine/outliers",
    )
    flags = ("bad_inches", "bad_ram", "bad_weight", "bad_price")
    return quarantined.select(
        "row_no", "laptop_id", "inches", "ram", "weight", "price_euros", *flags
    )


def remove_outliers_strict(
    spark: SparkSession, data_dir: str, bounds: Bounds = MAINSTREAM_BOUNDS
) -> DataFrame:
    """Return the listings within the stricter mainstream bounds, with RAM and weight parsed as numbers."""
    ram_gb = units.ram_gb(_measure_or_zero("ram")).alias("ram_gb")
    weight_kg = units.weight_kg(_measure_or_zero("weight")).alias("weight_kg")
    valid_listings = read_listings(spark, data_dir).filter(bounds.is_plausible())
    return valid_listings.select(
        "row_no",
        "laptop_id",
        "company",
        "product",
        "inches",
        ram_gb,
        weight_kg,
        "price_euros",
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings that contain any null or NaN value."""
    return drop_missing(read_listings(spark, data_dir))


def fill_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank text columns with 'Unknown', and missing RAM and weight with zero."""
    return fill_missing(
        read_listings(spark, data_dir),
        dict.fromkeys(TEXT_COLUMNS, UNKNOWN),
        ZERO_MEASURES,
    )


def match_error_duplicates(
    spark: SparkSession, data_dir: str, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Match each listing above the maximum size or price to the plausible listings it duplicates."""
    return trace_error_copies(read_listings(spark, data_dir), bounds)


def derive_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each laptop type's plausible price range from the feed."""
    return compute_price_bounds_per_type(read_listings(spark, data_dir))
