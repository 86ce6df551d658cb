"""End-to-end loads from raw listings into a star schema.

A target directory holds the four tables, plus `quarantine/`, `reports/` and `exports/`. Loads are idempotent:
rerunning a completed or interrupted load leaves the four tables in the same state as a single complete run.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import schemas
from shelfmill.operators.dimensions import distinct_texts, encode
from shelfmill.operators.joins import Lookup
from shelfmill.operators.ordering import latest_per_key
from shelfmill.operators.profiling import DEFAULT_STEPS, Step, quality_report
from shelfmill.plans import prices
from shelfmill.plans.cleaning import (
    DEFAULT_BOUNDS,
    Bounds,
    CleaningRules,
    standardize_listings,
)
from shelfmill.plans.ingest import LISTING_CSV, ingest
from shelfmill.plans.reports import write_report
from shelfmill.plans.spelling import MAX_COMPANY_DISTANCE
from shelfmill.plans.star import DETAIL_COLUMNS, DIMENSIONS, Star, StarStore
from shelfmill.plans.transform import rejection_reason, transform, weight_kg
from shelfmill.runtime import run_concurrently, new_staging_path, materialize, staging
from shelfmill.sources.csv_files import export_csv
from shelfmill.sources.csv_lines import LATIN_1
from shelfmill.sources.tables import read_listings, read_table
from shelfmill.sources.versioned import Quarantine


class ValidatedListings(NamedTuple):
    """Raw listings split by validation result. Accepted rows are in bounds and complete; the rest have a reason."""

    listings: DataFrame
    plausible: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    with_verdict: DataFrame


@contextmanager
def judging(listings: DataFrame, bounds: Bounds) -> Iterator[ValidatedListings]:
    """Validate listings in one pass and stage them within the context, partitioned by verdict to allow pruning."""
    reason = F.col("reason")
    verdict = F.col("verdict")
    verdict_expr = (
        F.when(reason == "", "accepted")
        .when(reason.startswith("bad_"), "outlier")
        .otherwise("incomplete")
    )
    validated = listings.withColumn("reason", rejection_reason(bounds)).withColumn(
        "verdict", verdict_expr
    )
    with staging(validated, "verdict") as staged:
        yield ValidatedListings(
            staged.select(listings.columns),
            staged.filter(verdict != "outlier").select(listings.columns),
            staged.filter(verdict == "accepted").select(listings.columns),
            staged.filter(verdict != "accepted").select(
                *schemas.NUMBERED_LISTING.names, "reason"
            ),
            staged.drop("reason"),
        )


def get_latest_laptops(
    accepted: DataFrame,
    id_lookups: Mapping[str, Lookup],
    rules: CleaningRules,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the latest accepted listing for each laptop, overall or `per` batch, with its row_no.

    Deduplication runs first, so only the latest rows are standardized and have their components mapped to ids.
    """
    latest = latest_per_key(accepted, [*per, "laptop_id"], ["row_no"])
    if not all(lookup.is_small for lookup in id_lookups.values()):
        # Materialize because a salted join scans its input twice.
        latest = materialize(latest)
    latest = encode(latest, DIMENSIONS, id_lookups)
    measures = {
        "inches": F.round("inches", 2),
        "weight_kg": weight_kg(),
        "price": F.round("price_euros", 2),
    }
    return (
        standardize_listings(latest, rules)
        .withColumns(measures)
        .select(*per, *schemas.LAPTOP.names, "row_no")
    )


def prepare_laptops(
    validated: ValidatedListings,
    rules: CleaningRules,
    store: StarStore,
    label: str = "",
    per: Sequence[str] = (),
) -> DataFrame:
    """Run every load step except the laptop upsert, and return the `get_latest_laptops` rows to upsert.

    Missing tables are created, rejected listings are quarantined, and new components are added to the dimensions.
    """

    def extend_dimensions() -> Mapping[str, Lookup]:
        texts, _ = run_concurrently(
            store.spark,
            partial(distinct_texts, validated.accepted, DIMENSIONS),
            store.create,
        )
        return store.add_members(texts)

    quarantine_rejected = partial(
        Quarantine(store.spark, store.path, "listings").append,
        validated.rejected,
        label,
    )
    id_lookups, _ = run_concurrently(
        store.spark, extend_dimensions, quarantine_rejected
    )
    return get_latest_laptops(validated.accepted, id_lookups, rules, per)


def load_listings(
    listings: DataFrame, rules: CleaningRules, store: StarStore, label: str = ""
) -> DataFrame:
    """Clean, normalize and upsert raw listings into `store`, and return the upserted laptops."""
    with judging(listings, rules.bounds) as validated:
        return store.upsert_laptops(
            prepare_laptops(validated, rules, store, label), label
        )


def report_quality(
    listings: DataFrame, target: str, name: str, steps: Sequence[Step] = DEFAULT_STEPS
) -> None:
    """Report counts of rows, missing values and duplicate ids and products, as `name` plus each step's suffix."""
    metrics = quality_report(listings, ["laptop_id", "product"], steps)
    if len(steps) > 1:
        metrics = materialize(metrics)
    for step in steps:
        columns = (
            F.col(metric + step.suffix).alias(metric)
            for metric in ("n_rows", "n_missing", "n_repeated_values")
        )
        write_report(
            metrics.select("column_name", *columns), target, name + step.suffix
        )


def load_and_export(listings: DataFrame, rules: CleaningRules, target: str) -> Star:
    """Load raw listings into the star schema at `target`, report quality before and after, and export to CSV."""
    spark = listings.sparkSession
    store = StarStore(spark, target)

    def export(df: DataFrame, name: str) -> None:
        export_csv(df, f"{target}/exports", name)

    def load() -> Star:
        store.upsert_laptops(prepare_laptops(validated, rules, store))
        star = store.read()
        run_concurrently(
            spark, *(partial(export, df, name) for name, df in star.tables.items())
        )
        return star

    def export_and_report_transformed() -> None:
        transformed = materialize(
            transform(standardize_listings(validated.plausible, rules))
        )
        export(transformed, "transformed")
        report_quality(transformed, target, "quality_after")

    with judging(listings, rules.bounds) as validated:
        report_raw_quality = partial(
            report_quality, validated.listings, target, "quality_before"
        )
        return run_concurrently(
            spark, load, export_and_report_transformed, report_raw_quality
        )[0]


def load_csv(
    spark: SparkSession,
    source: DataFrame | str,
    rules: CleaningRules,
    target: str,
    encoding: str = LATIN_1,
) -> Star:
    """Run `load_and_export` on CSV files or a DataFrame of CSV lines, quarantining malformed lines."""
    return load_and_export(
        ingest(spark, source, target, replace(LISTING_CSV, encoding=encoding)),
        rules,
        target,
    )


def write_price_reports(star: Star, target: str) -> DataFrame:
    """Write the standard price reports under `<target>/reports`, and return the company summary."""
    report_builders = {
        "company_summary": lambda: prices.company_summary(star),
        "avg_price_by_company": lambda: prices.average_price(
            star.laptops, "company", "avg_price_by_company"
        ),
        "avg_price_by_type": lambda: prices.average_price(
            star.laptops, "type_name", "avg_price_by_type"
        ),
        "most_expensive_laptops": lambda: prices.get_most_expensive(star),
        "cheapest_laptops": lambda: prices.get_cheapest(star),
        "price_rank_in_company": lambda: prices.rank_within_company(star),
    }

    def write(name: str) -> DataFrame:
        return write_report(report_builders[name](), target, name)

    summary, *_ = run_concurrently(
        star.laptops.sparkSession, *(partial(write, name) for name in report_builders)
    )
    return summary


def load_and_report(
    listings: DataFrame, rules: CleaningRules, target: str
) -> DataFrame:
    """Load raw listings into the star schema at `target`, then write the price reports from its tables."""
    store = StarStore(listings.sparkSession, target)
    load_listings(listings, rules, store)
    return write_price_reports(store.read(), target)


def classify_load_outcomes(before: Star, after: Star, loaded: DataFrame) -> DataFrame:
    """Return every laptop after a load with its detail columns and outcome: 'inserted', 'updated' or 'kept'."""
    existing = before.laptops.select("laptop_id", F.lit("updated").alias("outcome"))
    upserted = (
        loaded.select("laptop_id")
        .join(existing, "laptop_id", "left")
        .fillna("inserted")
    )
    classified = after.laptops.join(upserted, "laptop_id", "left").fillna(
        {"outcome": "kept"}
    )
    return after.with_parts(classified).select(*DETAIL_COLUMNS, "outcome")


def etl_csv_to_star(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Load raw CSV lines end to end, and return the written laptops with their dimension ids and attributes."""
    lines = read_table(spark, data_dir, "csv_lines", spread=True)
    rules = CleaningRules.read(spark, data_dir, max_distance, bounds)
    star = load_csv(spark, lines, rules, output or new_staging_path(spark, "star"))
    return star.with_parts(star.laptops)


def etl_feed_into_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Upsert the feed into a copy of the stored star schema, keeping dimension ids; return each laptop's outcome."""
    existing = Star.read(spark, data_dir)
    store = StarStore(spark, output or new_staging_path(spark, "star"))
    read_rules = partial(CleaningRules.read, spark, data_dir, max_distance, bounds)
    rules, _ = run_concurrently(spark, read_rules, partial(store.create, existing))
    loaded = load_listings(read_listings(spark, data_dir, spread=True), rules, store)
    return classify_load_outcomes(existing, store.read(), loaded)


def etl_feed_to_price_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Load the feed into an empty star schema, write the price reports, and return the company summary."""
    listings = read_listings(spark, data_dir, spread=True)
    rules = CleaningRules.read(spark, data_dir, max_distance, bounds)
    return load_and_report(listings, rules, output or new_staging_path(spark, "star"))
