"""The transform job, which parses the composite fields of cleaned listings, and the validation rules for loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.functions import units
from shelfmill.functions.logic import (
    all_matching_labels,
    all_of,
    first_matching_label,
    holds,
)
from shelfmill.plans.cleaning import (
    TEXT_COLUMNS,
    DEFAULT_BOUNDS,
    Bounds,
    CleaningRules,
    clean,
)
from shelfmill.plans.spelling import MAX_COMPANY_DISTANCE
from shelfmill.plans.star import DIMENSIONS, COMPONENT_COLUMNS
from shelfmill.runtime import new_staging_path, materialize
from shelfmill.sources.csv_files import export_csv
from shelfmill.sources.tables import read_listings

# An in-bounds listing contains a null after the transform if and only if one of these raw columns is null.
_REQUIRED_COLUMNS = ("laptop_id", *TEXT_COLUMNS)


def weight_kg() -> Column:
    """Parse the weight column as kilograms, rounded to 2 decimals."""
    return units.parse_weight_kg(F.col("weight")).cast("double")


def transform(cleaned: DataFrame) -> DataFrame:
    """Replace the CPU, GPU and screen strings with their parsed components, and weight with numeric weight_kg."""
    components = {
        name: column
        for dimension in DIMENSIONS
        for name, column in dimension.part_columns().items()
    }
    parsed = cleaned.withColumns(
        {name: components[name] for name in COMPONENT_COLUMNS}
        | {"weight_kg": weight_kg()}
    )
    return parsed.drop(*(dimension.source for dimension in DIMENSIONS), "weight")


def explode_drives(df: DataFrame) -> DataFrame:
    """Explode memory into one row per drive, with drive_no (1-based), size_gb and kind. Null memory yields no rows."""
    drives = df.select(
        "*", F.posexplode(units.drive_texts(F.col("memory"))).alias("place", "drive")
    )
    size_gb, kind = units.read_drive(F.col("drive"))
    drive_no = F.col("place") + 1
    return drives.select(
        *df.columns,
        drive_no.alias("drive_no"),
        size_gb.alias("size_gb"),
        kind.alias("kind"),
    )


def run_transform(listings: DataFrame, rules: CleaningRules, output: str) -> DataFrame:
    """Clean and transform raw listings, and export them as timestamped CSV under `<output>/exports`."""
    transformed = materialize(transform(clean(listings, rules)))
    export_csv(transformed, f"{output}/exports", "laptops")
    return transformed


def rejection_reason(bounds: Bounds) -> Column:
    """Return a raw listing's rejection reasons, bounds violations first (e.g. 'bad_price,missing:cpu'); '' if valid."""
    return all_matching_labels(
        bounds.faults()
        | {f"missing:{name}": F.isnull(name) for name in _REQUIRED_COLUMNS}
    )


def compute_load_funnel(listings: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count rows and distinct products by load outcome and company name match status."""
    outcome = first_matching_label(
        {
            "outlier": ~holds(rules.bounds.is_plausible()),
            "incomplete": ~_is_complete(),
            "superseded": F.lit(True),
        }
    )
    company_status = first_matching_label(
        {
            "missing": F.isnull("company"),
            "unmatched": F.isnull("nearest"),
            "valid": F.col("nearest") == F.col("company"),
            "corrected": F.lit(True),
        }
    )
    matched = rules.companies.with_nearest(
        listings, "company", rules.max_distance, "nearest"
    )
    labeled = matched.withColumns(
        {"outcome": outcome, "company_status": company_status}
    )
    outcomes = materialize(
        labeled.select("outcome", "company_status", "product", "laptop_id", "row_no")
    )

    # Count every accepted row as superseded, then reclassify each laptop's latest row as 'loaded' with
    # -1/+1 adjustments. This avoids a join on laptop_id, so skewed ids add no extra cost.
    latest_rows = (
        outcomes.filter(F.col("outcome") == "superseded")
        .groupBy("laptop_id")
        .agg(F.max_by(F.struct("company_status", "product"), "row_no").alias("last"))
    )
    adjustments = latest_rows.selectExpr(
        "last.*", "stack(2, 'superseded', -1, 'loaded', 1) AS (outcome, n_rows)"
    )
    return (
        outcomes.select(
            "outcome", "company_status", "product", F.lit(1).alias("n_rows")
        )
        .unionByName(adjustments)
        .groupBy("outcome", "company_status", "product")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(F.col("n_rows") > 0)
        .groupBy("outcome", "company_status")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("product").alias("n_products"))
    )


def _is_complete() -> Column:
    return all_of(F.isnotnull(name) for name in _REQUIRED_COLUMNS)


def transform_laptop_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Return the cleaned feed with its screen, CPU and GPU strings parsed, and export it as CSV."""
    listings = read_listings(spark, data_dir, spread=True)
    rules = CleaningRules.read(spark, data_dir, max_distance, bounds)
    return run_transform(
        listings, rules, output or new_staging_path(spark, "transform")
    )


def cleaning_funnel(
    spark: SparkSession,
    data_dir: str,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Reconcile a load by counting all raw rows by outcome and company name match status."""
    rules = CleaningRules.read(spark, data_dir, max_distance, bounds)
    return compute_load_funnel(read_listings(spark, data_dir, spread=True), rules)


def parse_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's RAM and weight into numbers and normalized strings; unparseable values become null."""
    parsed = read_listings(spark, data_dir, spread=True).select(
        "row_no",
        units.ram_gb(F.col("ram"), shape=r"[0-9]{1,9}").alias("ram_gb"),
        units.parse_weight_kg(F.col("weight"), shape=r"[0-9]{1,6}(?:\.[0-9]+)?").alias(
            "weight_kg"
        ),
    )
    return parsed.withColumns(
        {
            "weight_kg": F.col("weight_kg").cast("double"),
            "ram_text": units.append_unit(F.col("ram_gb"), units.RAM_UNIT),
            "weight_text": units.append_unit(
                units.tidy_decimal(F.col("weight_kg").cast("string")), units.WEIGHT_UNIT
            ),
        }
    )


def split_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's storage string into one row per drive; size and kind are null if unparseable."""
    return explode_drives(
        read_listings(spark, data_dir, spread=True).select(
            "row_no", "laptop_id", "memory"
        )
    )
