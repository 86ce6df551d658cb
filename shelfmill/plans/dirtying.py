"""Dirty data generation: expand a clean inventory file into a large, corrupted dataset for testing cleaning rules."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from shelfmill import schemas
from shelfmill.functions.logic import first_matching_label, holds
from shelfmill.functions.randomness import KeyedRandom
from shelfmill.functions.units import RAM_UNIT, WEIGHT_UNIT
from shelfmill.operators.constraints import require_same_rows
from shelfmill.operators.corruption import (
    Uniform,
    add_error_copies,
    add_typos,
    id_stride,
)
from shelfmill.operators.profiling import has_duplicates
from shelfmill.operators.reshaping import create_single_row_df
from shelfmill.plans.cleaning import CleaningRules
from shelfmill.plans.reports import write_report
from shelfmill.runtime import run_concurrently, new_staging_path, materialize
from shelfmill.sources.csv_files import export_csv, read_export
from shelfmill.sources.tables import read_table

SEED = 42
# Outlier ranges from which the measurements of error copies are sampled.
ABSURD_VALUES = {
    "inches": Uniform(20, 100),
    "ram": Uniform(120, 512, decimals=0, unit=RAM_UNIT),
    "weight": Uniform(30, 200, unit=WEIGHT_UNIT),
    "price_euros": Uniform(150_000, 999_999),
}
DIRTY_LISTING_SCHEMA = schemas.joined(
    schemas.columns(row_no=schemas.LONG, copy_no=IntegerType()), schemas.LISTING
)

_ROWS_PER_TASK = 2_000_000
_COPIES_PER_MASK = 64
_ID_CHECK_SCHEMA = schemas.columns(n_rows=schemas.LONG, all_ids_unique=BooleanType())


def misspell_companies(stock: DataFrame, seed: int = SEED) -> DataFrame:
    """Inject a typo into the company name in 10% of the rows."""
    return add_typos(stock, ["company"], KeyedRandom(seed, ["row_no"]))


def with_error_copies(
    stock: DataFrame, n_copies: int = 1, seed: int = SEED
) -> DataFrame:
    """Return the stock rows as listings, each followed by copies with outlier or missing measurements.

    The result is materialized eagerly. Raises ConstraintViolation if copy 0 doesn't exactly match the original rows.
    """
    listings = materialize(_generate_error_copies(stock, n_copies, seed))
    _require_originals(stock, listings)
    return listings


def _as_listings(stock: DataFrame) -> DataFrame:
    return stock.withColumn("price_euros", F.col("price").cast("double")).select(
        schemas.NUMBERED_LISTING.names
    )


def _generate_error_copies(stock: DataFrame, n_copies: int, seed: int) -> DataFrame:
    listings = add_error_copies(
        _as_listings(stock),
        "laptop_id",
        n_copies,
        ABSURD_VALUES,
        KeyedRandom(seed, ["row_no"]),
    )
    return listings.select(DIRTY_LISTING_SCHEMA.names)


def _require_originals(stock: DataFrame, rows: DataFrame) -> None:
    require_same_rows(
        _as_listings(stock), rows.filter(F.col("copy_no") == 0).drop("copy_no")
    )


def generate_dirty_listings(
    stock: DataFrame, n_copies: int = 100, seed: int = SEED
) -> DataFrame:
    """Return the stock with typos in company names and `n_copies` error copies of every row."""
    # Size partitions by the output row count, which is many times the input row count.
    n_output_rows = stock.count() * (n_copies + 1)
    parallelism = stock.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * (n_output_rows // (parallelism * _ROWS_PER_TASK) + 1)
    return _generate_error_copies(
        misspell_companies(stock, seed).repartition(n_partitions, "row_no"),
        n_copies,
        seed,
    )


def audit_copies(rows: DataFrame, stride: int) -> DataFrame:
    """Compute the row count, distinct id count, missing measurement count and price range per copy_no.

    Subtracting copy_no * `stride` from a copy's id recovers the original id. A bitmask per original id records
    which copies contain it, giving exact distinct counts without shuffling every copy.
    """
    copy_no = F.col("copy_no")
    with_copy_bits = rows.withColumns(
        {
            "original_id": F.col("laptop_id") - copy_no.cast("long") * stride,
            "first_copy": copy_no - copy_no % _COPIES_PER_MASK,
            "copy_bit": F.call_function(
                "shiftleft", F.lit(1).cast("long"), copy_no % _COPIES_PER_MASK
            ),
        }
    )
    copy_keys = ["copy_no"]
    id_keys = ["original_id", "first_copy"]
    stats = materialize(
        with_copy_bits.groupingSets([copy_keys, id_keys], *copy_keys, *id_keys).agg(
            F.count("*").alias("n_rows"),
            F.min("laptop_id").alias("min_id"),
            F.max("laptop_id").alias("max_id"),
            F.sum(sum(F.isnull(name).cast("int") for name in ABSURD_VALUES)).alias(
                "n_missing"
            ),
            F.min("price_euros").alias("min_price"),
            F.max("price_euros").alias("max_price"),
            F.bit_or("copy_bit").alias("copies"),
        )
    )
    id_counts = (
        stats.filter(F.isnotnull("original_id"))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(_COPIES_PER_MASK - 1)))
        )
        .groupBy((F.col("first_copy") + F.col("place")).alias("copy_no"))
        .agg(F.sum(F.getbit("copies", "place")).alias("n_ids"))
    )
    audit = (
        stats.filter(copy_no.isNotNull())
        .join(id_counts, "copy_no", "left")
        .fillna({"n_ids": 0})
    )
    return audit.select(
        "copy_no",
        "n_rows",
        "n_ids",
        "min_id",
        "max_id",
        "n_missing",
        "min_price",
        "max_price",
    )


def score_cleaning(
    stock: DataFrame, dirty_listings: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Evaluate `rules` against `stock` as ground truth, returning n_rows per row kind and outcome.

    An 'error_copy' is either 'dropped' or 'kept'. An original row ('intact' or 'misspelt') has the outcome
    'dropped', 'right_maker' or 'wrong_maker'.
    """
    is_original = F.col("copy_no") == 0
    is_kept = holds(rules.bounds.is_plausible())
    copies = dirty_listings.filter(~is_original).select(
        F.lit("error_copy").alias("kind"), is_kept.alias("is_kept")
    )

    originals = dirty_listings.filter(is_original).select(
        "row_no", "company", is_kept.alias("is_kept")
    )
    corrected = rules.companies.with_nearest(
        originals, "company", rules.max_distance, "nearest"
    )
    true_company = F.col("true_company")
    evaluated = corrected.join(
        stock.select("row_no", F.col("company").alias("true_company")), "row_no"
    ).select(
        F.when(true_company.eqNullSafe(F.col("company")), "intact")
        .otherwise("misspelt")
        .alias("kind"),
        "is_kept",
        true_company.eqNullSafe(F.coalesce("nearest", "company")).alias("is_right"),
    )

    is_correct = F.col("is_right")
    outcome = first_matching_label(
        {
            "dropped": ~F.col("is_kept"),
            "right_maker": is_correct,
            "wrong_maker": ~is_correct,
            "kept": F.lit(True),
        }
    )
    combined = evaluated.unionByName(copies, allowMissingColumns=True)
    return combined.groupBy("kind", outcome.alias("outcome")).agg(
        F.count("*").alias("n_rows")
    )


def run_dirtying(
    stock: DataFrame,
    output: str,
    n_copies: int = 100,
    seed: int = SEED,
    compression: str = "gzip",
) -> DataFrame:
    """Export the misspelt stock and its error copies as CSV, and write audit reports on the exported files.

    Raises ConstraintViolation if copy 0 in the export doesn't exactly match the misspelt stock.
    """
    spark = stock.sparkSession
    dirty_listings = generate_dirty_listings(stock, n_copies, seed)
    path = export_csv(
        dirty_listings,
        f"{output}/exports",
        "laptops_dirty",
        compression=compression,
        exact=True,
    )

    exported = read_export(spark, path, DIRTY_LISTING_SCHEMA)
    audit, _ = run_concurrently(
        spark,
        lambda: write_report(
            audit_copies(exported, id_stride(stock, "laptop_id")), output, "copies"
        ),
        lambda: _require_originals(misspell_companies(stock, seed), exported),
    )
    copy_stats = sorted(audit.collect(), key=lambda row: row.min_id)
    unique_per_copy = all(row.n_ids == row.n_rows for row in copy_stats)
    id_ranges_disjoint = all(
        lower.max_id < upper.min_id for lower, upper in pairwise(copy_stats)
    )
    all_unique = unique_per_copy and (
        id_ranges_disjoint or not has_duplicates(exported, "laptop_id")
    )
    write_report(
        create_single_row_df(
            spark, _ID_CHECK_SCHEMA, sum(row.n_rows for row in copy_stats), all_unique
        ),
        output,
        "ids",
    )
    return audit


def inject_typos(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each stock row's company alongside dirty_company, which has a one-character typo in 10% of the rows."""
    stock = read_table(spark, data_dir, "inventory").select(
        "row_no", F.col("company").alias("original"), "company"
    )
    return misspell_companies(stock, seed).toDF("row_no", "company", "dirty_company")


def error_copies(
    spark: SparkSession, data_dir: str, n_copies: int = 1, seed: int = SEED
) -> DataFrame:
    """Return the stock plus copies of every row with new ids and outlier or missing measurements."""
    return with_error_copies(read_table(spark, data_dir, "inventory"), n_copies, seed)


def dirtify_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_copies: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Export the stock as a dirty CSV (101 times the rows by default) and return a per-copy audit of the files."""
    stock = read_table(spark, data_dir, "inventory")
    return run_dirtying(
        stock, output or new_staging_path(spark, "dirtying"), n_copies, seed
    )
