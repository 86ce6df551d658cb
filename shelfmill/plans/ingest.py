"""CSV ingestion and export of listings."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill import schemas
from shelfmill.runtime import new_staging_path, stage
from shelfmill.sources.csv_files import export_csv, read_export
from shelfmill.sources.csv_lines import (
    IDENTIFIER_PATTERN,
    INTEGER,
    LATIN_1,
    NUMBER_PATTERN,
    CsvLayout,
    read_lines,
)
from shelfmill.sources.tables import read_listings, read_table
from shelfmill.sources.versioned import Quarantine

LISTING_CSV = CsvLayout(
    schemas.LISTING,
    {
        "laptop_id": IDENTIFIER_PATTERN,
        "inches": NUMBER_PATTERN,
        "price_euros": NUMBER_PATTERN,
    },
    encoding=LATIN_1,
)
STOCK_CSV = CsvLayout(
    schemas.STOCK_ITEM,
    {"laptop_id": IDENTIFIER_PATTERN, "inches": NUMBER_PATTERN, "price": INTEGER},
    required=("laptop_id", "price"),
    encoding=LATIN_1,
)


def ingest(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    layout: CsvLayout = LISTING_CSV,
) -> DataFrame:
    """Parse `source` (a DataFrame of raw lines, or the path to a CSV file or directory) into typed rows.

    Malformed lines are quarantined in `<output>/quarantine/lines` with their file, line number and rejection reason.
    """
    lines = source if isinstance(source, DataFrame) else read_lines(spark, source)
    parsed = stage(layout.parse(lines))
    Quarantine(spark, output, "lines").append(layout.rejected(parsed))
    return layout.accepted(parsed)


def read_laptop_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw CSV lines into typed listings, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "csv_lines", spread=True)
    return ingest(spark, lines, output or new_staging_path(spark, "ingest"))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected CSV lines with their rejection reasons, so they can be fixed upstream."""
    return LISTING_CSV.rejected(
        LISTING_CSV.parse(read_table(spark, data_dir, "csv_lines", spread=True))
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's column names and inferred types, to reveal schema mismatches between files."""
    return LISTING_CSV.infer_types(
        read_table(spark, data_dir, "csv_lines", spread=True)
    )


def csv_export_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the feed as timestamped CSV and read it back, so the round trip can be checked for data loss."""
    listings = read_listings(spark, data_dir, spread=True)
    path = export_csv(
        listings, output or new_staging_path(spark, "export"), "laptops", single_file
    )
    return read_export(spark, path, schemas.NUMBERED_LISTING)
