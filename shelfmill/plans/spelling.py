"""Review, route and correct misspelled company and product names."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.functions.logic import holds
from shelfmill.functions.similarity import (
    blended_similarity,
    fold_ascii_case,
    plain_words,
    similarity,
)
from shelfmill.operators.components import label_components
from shelfmill.operators.edit_distance import find_nearest_matches, find_one_edit_edges
from shelfmill.operators.joins import Lookup, salted_join
from shelfmill.operators.vocabulary import Vocabulary
from shelfmill.runtime import new_staging_path, materialize, repartition_by_key
from shelfmill.sources.tables import read_listings, read_table
from shelfmill.sources.versioned import publish

MAX_COMPANY_DISTANCE = 50
MIN_SCORE = 50


class Scoring(NamedTuple):
    """A string similarity metric from 0 to 100, defined by a preprocessing function and a comparison function."""

    prepare: Callable[[Column], Column]
    compare: Callable[[Column, Column], Column]


WHOLE_TEXT = Scoring(fold_ascii_case, similarity)
BLENDED = Scoring(plain_words, blended_similarity)


def valid_companies(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the vocabulary of valid company names."""
    return Vocabulary(read_table(spark, data_dir, "valid_companies"))


def count_spellings(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value of `column` with its row count, n_rows."""
    return (
        df.filter(F.isnotnull(column)).groupBy(column).agg(F.count("*").alias("n_rows"))
    )


def score_spellings(
    spellings: DataFrame, companies: Vocabulary, scoring: Scoring
) -> DataFrame:
    """Add best_company and its score to distinct company spellings, breaking ties by vocabulary order."""
    values = spellings.withColumnRenamed("company", "value")
    matches = companies.best_matches(
        values, lambda value, name: -scoring.compare(value, name), scoring.prepare
    )
    return matches.select(*values.columns, "name", F.abs("cost")).toDF(
        *spellings.columns, "best_company", "score"
    )


def correct_by_score(
    listings: DataFrame, companies: Vocabulary, scoring: Scoring, min_score: float
) -> DataFrame:
    """Add corrected_company and score, using the best match if it reaches `min_score` and the original name otherwise.

    Each distinct spelling is scored once.
    """
    scored = score_spellings(
        listings.select("company").dropna().distinct(), companies, scoring
    )
    corrections = Lookup.of(
        scored.select(
            "company",
            _best_match_or_original(min_score).alias("corrected_company"),
            "score",
        )
    )
    return corrections.join(listings, ["company"]).select(
        *listings.columns, "corrected_company", "score"
    )


def find_invalid_companies(listings: DataFrame, companies: Vocabulary) -> DataFrame:
    """Return company and n_rows for company names missing from the vocabulary."""
    spellings = companies.with_listed(
        count_spellings(listings, "company"), "company", "is_valid"
    )
    return spellings.filter(~F.col("is_valid")).drop("is_valid")


def match_to_catalogue(
    listings: DataFrame, catalogue: DataFrame, max_distance: int
) -> DataFrame:
    """Return products missing from the catalogue, with row counts and any nearest match within `max_distance`."""
    catalogue_names = materialize(
        repartition_by_key(catalogue.select("product").distinct(), "product")
    )
    unmatched = count_spellings(listings, "product").join(
        catalogue_names, "product", "left_anti"
    )
    unmatched = materialize(repartition_by_key(unmatched, "product"))
    matches = find_nearest_matches(
        unmatched.select("product"), catalogue_names, max_distance
    )
    matches = matches.select(
        F.col("probe").alias("product"),
        F.col("target").alias("matched_product"),
        "distance",
    )
    return unmatched.join(matches, "product", "left")


def group_spellings(listings: DataFrame) -> DataFrame:
    """Map each product to the most frequent spelling in its connected component, linking names at edit distance 1."""
    spellings = materialize(
        repartition_by_key(count_spellings(listings, "product"), "product")
    )
    groups = label_components(
        spellings, "product", "n_rows", find_one_edit_edges(spellings.select("product"))
    )
    return groups.withColumnsRenamed(
        {"group_name": "canonical_product", "group_size": "n_spellings"}
    )


def get_known_companies(inventory: DataFrame, stored_laptops: DataFrame) -> DataFrame:
    """Return known_company per laptop_id from its latest inventory row, falling back to the stored laptop."""
    latest_inventory = inventory.groupBy("laptop_id").agg(
        F.max_by("company", "row_no").alias("stocked")
    )
    joined = latest_inventory.join(
        stored_laptops.select("laptop_id", "company"), "laptop_id", "full"
    )
    return joined.select(
        "laptop_id", F.coalesce("stocked", "company").alias("known_company")
    ).dropna()


def evaluate_corrections(
    listings: DataFrame,
    ground_truth: DataFrame,
    companies: Vocabulary,
    max_distance: int,
    min_score: float,
) -> DataFrame:
    """Compute correction accuracy per method and known_company, for listings whose company differs from the known one.

    Listings are aggregated by spelling first, so each method corrects each spelling once.
    """
    labelled = salted_join(
        listings.select("laptop_id", "company").dropna(),
        ground_truth,
        ["laptop_id"],
        "inner",
    )
    mismatches = materialize(
        labelled.filter(F.col("company") != F.col("known_company"))
        .groupBy("company", "known_company")
        .count()
    )
    spellings = mismatches.select("company").distinct()
    nearest = companies.with_nearest(spellings, "company", max_distance, "nearest")
    corrections = nearest.select(
        F.lit("distance"), "company", F.coalesce("nearest", "company")
    )
    for method, scoring in {"similarity": WHOLE_TEXT, "blended": BLENDED}.items():
        scored = score_spellings(spellings, companies, scoring)
        corrections = corrections.union(
            scored.select(F.lit(method), "company", _best_match_or_original(min_score))
        )

    def count_matching(column: str) -> Column:
        return F.sum(
            F.when(F.col("corrected") == F.col(column), F.col("count")).otherwise(0)
        )

    n_rows = F.sum("count")
    n_correct = count_matching("known_company")
    n_unchanged = count_matching("company")
    return (
        mismatches.join(corrections.toDF("method", "company", "corrected"), "company")
        .groupBy("method", "known_company")
        .agg(
            n_rows.alias("n_rows"),
            n_correct.alias("n_right"),
            n_unchanged.alias("n_unchanged"),
            (n_rows - n_correct - n_unchanged).alias("n_wrong"),
            (n_correct / n_rows).alias("accuracy"),
        )
    )


def _best_match_or_original(min_score: float) -> Column:
    return F.when(F.col("score") >= min_score, F.col("best_company")).otherwise(
        F.col("company")
    )


def split_by_valid_company(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route whole listings, in one pass, into the folders status=valid, status=invalid and status=missing."""
    feed = read_table(spark, data_dir, "laptop_feed", spread=True)
    flagged = valid_companies(spark, data_dir).with_listed(feed, "company", "is_valid")
    status = (
        F.when(F.isnull("company"), "missing")
        .when(F.col("is_valid"), "valid")
        .otherwise("invalid")
    )
    with_status = flagged.select(*feed.columns, status.alias("status"))
    published = publish(
        with_status,
        f"{output or new_staging_path(spark, 'routing')}/listings",
        partition_by=["status"],
    )
    return published.select("row_no", "laptop_id", "company", "status")


def company_correction_map(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_COMPANY_DISTANCE
) -> DataFrame:
    """Return each invalid company name with its nearest valid name, edit distance and tie count, for review."""
    companies = valid_companies(spark, data_dir)
    invalid = find_invalid_companies(
        read_listings(spark, data_dir), companies
    ).withColumnRenamed("company", "value")
    nearest = companies.with_ties(
        companies.best_matches(invalid, F.levenshtein, ties_by="name"), F.levenshtein
    )
    return nearest.select(
        F.col("value").alias("company"),
        "n_rows",
        F.col("name").alias("nearest_company"),
        F.col("cost").alias("distance"),
        F.col("n_ties").cast("int").alias("n_nearest"),
        (F.col("cost") <= max_distance).alias("applied"),
    )


def corrected_company_counts(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_COMPANY_DISTANCE
) -> DataFrame:
    """Count rows and misspellings per corrected company name."""
    spellings = count_spellings(read_listings(spark, data_dir), "company")
    matched = valid_companies(spark, data_dir).with_nearest(
        spellings, "company", max_distance, "nearest"
    )
    is_misspelled = holds(F.col("nearest") != F.col("company"))
    top_misspelling = F.min(
        F.when(is_misspelled, F.struct(-F.col("n_rows"), "company"))
    )["company"]
    return matched.groupBy(F.coalesce("nearest", "company").alias("company")).agg(
        F.bool_or(F.isnotnull("nearest")).alias("is_valid"),
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(is_misspelled, F.col("n_rows")).otherwise(0)).alias("n_corrected"),
        F.count_if(is_misspelled).alias("n_misspellings"),
        top_misspelling.alias("commonest_misspelling"),
    )


def company_threshold_sweep(
    spark: SparkSession, data_dir: str, step: int = 10
) -> DataFrame:
    """Count the invalid spellings and rows corrected at each similarity threshold from 0 to 100, to tune min_score."""
    companies = valid_companies(spark, data_dir)
    scored = score_spellings(
        find_invalid_companies(read_listings(spark, data_dir), companies),
        companies,
        WHOLE_TEXT,
    )
    score_counts = scored.groupBy("score").agg(
        F.count("*").alias("n_spellings"), F.sum("n_rows").alias("n_rows")
    )
    is_corrected = F.col("score") >= F.col("min_score")
    return (
        score_counts.withColumn(
            "min_score", F.explode(F.lit(list(range(0, 101, step))))
        )
        .groupBy("min_score")
        .agg(
            F.sum(F.when(is_corrected, F.col("n_spellings")).otherwise(0)).alias(
                "n_spellings_corrected"
            ),
            F.sum(F.when(is_corrected, F.col("n_rows")).otherwise(0)).alias(
                "n_rows_corrected"
            ),
            F.sum(F.when(is_corrected, 0).otherwise(F.col("n_rows"))).alias(
                "n_rows_left"
            ),
        )
    )


def correct_company_by_similarity(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Correct company names by whole-string similarity, ignoring ASCII case and leading or trailing spaces."""
    listings = read_listings(spark, data_dir).select("row_no", "company")
    return correct_by_score(
        listings, valid_companies(spark, data_dir), WHOLE_TEXT, min_score
    )


def correct_company_by_blended_score(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Correct makers even when they carry extra or reordered words, as in 'Obrix Computers, Ltd'."""
    listings = read_listings(spark, data_dir).select("row_no", "company")
    return correct_by_score(
        listings, valid_companies(spark, data_dir), BLENDED, min_score
    )


def compare_company_corrections(
    spark: SparkSession,
    data_dir: str,
    max_distance: int = MAX_COMPANY_DISTANCE,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Evaluate the three company correction methods, using inventory and stored laptops as ground truth."""
    ground_truth = get_known_companies(
        read_table(spark, data_dir, "inventory"),
        read_table(spark, data_dir, "stored_laptops"),
    )
    companies = valid_companies(spark, data_dir)
    return evaluate_corrections(
        read_listings(spark, data_dir), ground_truth, companies, max_distance, min_score
    )


def match_product_names(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Match the feed's unknown product names to the stored catalogue."""
    catalogue = read_table(spark, data_dir, "stored_laptops")
    return match_to_catalogue(read_listings(spark, data_dir), catalogue, max_distance)


def product_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product name variants under a canonical spelling without a reference list."""
    return group_spellings(read_listings(spark, data_dir))
