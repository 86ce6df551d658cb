"""Load CSV files into a relational serving database, and run SQL queries against the star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import schemas
from shelfmill.operators.dimensions import DimensionMembers, distinct_texts
from shelfmill.operators.profiling import Step
from shelfmill.plans.changes import (
    get_configured_database,
    create_database_tables,
    read_from_database,
)
from shelfmill.plans.cleaning import (
    STANDARDIZED_COLUMNS,
    DEFAULT_BOUNDS,
    Bounds,
    CleaningRules,
    standardize_listings,
)
from shelfmill.plans.loads import (
    ValidatedListings,
    judging,
    get_latest_laptops,
    report_quality,
)
from shelfmill.plans.prices import rank_within_company
from shelfmill.plans.spelling import MAX_COMPANY_DISTANCE
from shelfmill.plans.star import DETAIL_COLUMNS, DIMENSIONS, LAPTOP_TABLE, Star
from shelfmill.runtime import run_concurrently, new_staging_path, materialize
from shelfmill.sources.csv_files import export_csv, read_export
from shelfmill.sources.database import Database
from shelfmill.sources.tables import read_listings
from shelfmill.sources.versioned import Quarantine

# The company key is skewed, so ranks and averages are computed from distinct prices instead of a window per company.
PRICE_EXTREMES = f"""
WITH detail AS (
    SELECT {", ".join(DETAIL_COLUMNS)}
    FROM laptop JOIN cpu USING (cpu_id) JOIN gpu USING (gpu_id) JOIN screen_resolution USING (screen_id)
), makers AS (
    SELECT company, min(price) AS least, max(price) AS greatest, sum(n) - min_by(n, price) AS n_above_least,
           sum(price * n) / sum(n) AS avg_price_by_company
    FROM (SELECT company, price, count(*) AS n FROM detail GROUP BY company, price)
    GROUP BY company
), extremes AS (
    SELECT company, price, if(price = greatest, 1L, n_above_least + 1) AS price_rank, avg_price_by_company
    FROM makers LATERAL VIEW explode(array_distinct(array(least, greatest))) AS price
), types AS (
    SELECT type_name, avg(price) AS avg_price_by_type FROM detail GROUP BY type_name
)
SELECT {", ".join(DETAIL_COLUMNS)}, price_rank, avg_price_by_company, avg_price_by_type
FROM detail JOIN extremes USING (company, price) JOIN types USING (type_name)
"""


def load_into_database(
    listings: DataFrame, rules: CleaningRules, database: Database, output: str
) -> None:
    """Clean and normalize raw listings, then upsert new dimension rows followed by laptops into `database`.

    Missing tables are created and existing surrogate keys are preserved, so the load is idempotent and can be resumed.
    Rejected listings and quality reports are written to `output`.
    """
    spark = listings.sparkSession
    create_database_tables(database)

    def upsert() -> None:
        existing = {
            dim: database.read(spark, dim.name, schema, dim.id)
            for dim, schema in DIMENSIONS.items()
        }
        members = DimensionMembers(
            existing, distinct_texts(validated.accepted, DIMENSIONS)
        )
        changed_dims = filter(members.has_new, DIMENSIONS)
        upsert_tasks = (
            partial(database.upsert, members.new_rows(dim), dim.name, dim.id)
            for dim in changed_dims
        )
        key_lookups, *_ = run_concurrently(spark, members.text_ids, *upsert_tasks)
        laptops = materialize(
            get_latest_laptops(validated.accepted, key_lookups, rules).drop("row_no")
        )
        database.upsert(laptops, LAPTOP_TABLE, "laptop_id")

    with judging(listings, rules.bounds) as validated:
        run_concurrently(
            spark,
            upsert,
            partial(Quarantine(spark, output, "listings").append, validated.rejected),
            partial(_report_cleaning, validated, rules, output),
        )


def _report_cleaning(
    judged: ValidatedListings, rules: CleaningRules, output: str
) -> None:
    """Write quality_before for all listings and quality_after for standardized non-outliers, using shared scans."""
    is_plausible = F.col("verdict") != "outlier"
    raw_names = {name: f"raw_{name}" for name in STANDARDIZED_COLUMNS}
    listings = (
        judged.with_verdict.select(
            *judged.listings.columns, is_plausible.alias("is_plausible")
        )
        .withColumnsRenamed(raw_names)
        .withColumns(
            {
                name: F.when(F.col("is_plausible"), F.col(raw_names[name]))
                for name in STANDARDIZED_COLUMNS
            }
        )
    )
    steps = [
        Step("_before", stand_ins=raw_names),
        Step("_after", flags=["is_plausible"]),
    ]
    report_quality(standardize_listings(listings, rules), output, "quality", steps)


def load_csv_into_database(
    spark: SparkSession,
    path: str,
    encoding: str,
    database: Database,
    rules: CleaningRules,
    output: str,
) -> DataFrame:
    """Run `load_into_database` on CSV files, then return every laptop in the database with its price_rank.

    Files must use the `export_csv` format: a header, row_no before the listing fields, and LF line endings. Quoted
    fields may also contain line feeds. A malformed record fails the load before any row is written.
    """
    load_into_database(
        read_export(spark, path, schemas.NUMBERED_LISTING, encoding),
        rules,
        database,
        output,
    )
    star = read_from_database(spark, database)
    *dimensions, laptops = run_concurrently(
        spark, *(partial(materialize, df) for df in star.tables.values())
    )
    return rank_within_company(Star(laptops, dict(zip(star.dimensions, dimensions))))


def etl_csv_to_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
    database: Database | None = None,
) -> DataFrame:
    """Export the feed as UTF-8 CSV, load the files into a database, and rank the stored laptops by price."""
    output = output or new_staging_path(spark, "database")
    rules = CleaningRules.read(spark, data_dir, max_distance, bounds)
    path = export_csv(
        read_listings(spark, data_dir, spread=True), f"{output}/exports", "laptops"
    )
    return load_csv_into_database(
        spark,
        path,
        "UTF-8",
        database or get_configured_database(spark, output),
        rules,
        output,
    )


def sql_over_star(
    spark: SparkSession, data_dir: str, query: str = PRICE_EXTREMES
) -> DataFrame:
    """Run a SQL query against the stored star schema.

    The default query returns each company's most and least expensive laptops with average prices.
    """
    return Star.read(spark, data_dir).sql(query)
