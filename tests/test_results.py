"""Test every job that has a SQL equivalent against DuckDB on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfmill.plans import (
    changes,
    changes_sql,
    checks,
    checks_sql,
    cleaning,
    cleaning_sql,
    dimensions,
    dimensions_sql,
    ingest,
    ingest_sql,
    inventory,
    inventory_sql,
    loads,
    loads_sql,
    monthly,
    monthly_sql,
    prices,
    prices_sql,
    profiling,
    profiling_sql,
    repairs,
    repairs_sql,
    serving,
    serving_sql,
    spelling,
    spelling_sql,
    topics,
    topics_sql,
    transform,
    transform_sql,
)
from shelfmill.streaming import changes as streaming_changes
from shelfmill.streaming import csv_intake as streaming_csv_intake
from shelfmill.streaming import listings as streaming_listings
from shelfmill.streaming import requests as streaming_requests
from shelfmill.streaming import results_sql
from shelfmill.streaming import topics as streaming_topics
from tests.support import LARGE_DATA_CONF, assert_matches_sql

REFERENCE_SQL = {
    loads.etl_csv_to_star: loads_sql.LAPTOPS_FROM_CSV,
    loads.etl_feed_into_store: loads_sql.STORE_AFTER_FEED,
    loads.etl_feed_to_price_report: loads_sql.COMPANY_SUMMARY,
    monthly.etl_resume_monthly_loads: monthly_sql.LOAD_RECORD,
    serving.etl_csv_to_database: serving_sql.RANKED_FROM_EXPORT,
    serving.sql_over_star: serving_sql.PRICE_EXTREMES,
    ingest.read_laptop_csv: ingest_sql.CSV_LISTINGS,
    ingest.csv_rejected_lines: ingest_sql.REJECTED_LINES,
    ingest.csv_infer_types: ingest_sql.INFERRED_TYPES,
    ingest.csv_export_roundtrip: ingest_sql.EXPORTED_LISTINGS,
    profiling.profile_laptop_feed: profiling_sql.COLUMN_PROFILE,
    profiling.describe_feed_numbers: profiling_sql.NUMBER_SUMMARY,
    profiling.category_value_counts: profiling_sql.CATEGORY_COUNTS,
    profiling.product_configurations: profiling_sql.CONFIGURATIONS_PER_PRODUCT,
    profiling.repeated_product_examples: profiling_sql.PRODUCT_EXAMPLES,
    profiling.gpu_brand_counts: profiling_sql.GPU_BRAND_COUNTS,
    profiling.rows_after_offset: profiling_sql.ROWS_AFTER_OFFSET,
    profiling.search_components: profiling_sql.COMPONENT_MATCHES,
    checks.check_primary_key: checks_sql.KEY_VIOLATIONS,
    checks.check_not_null: checks_sql.MISSING_VALUES,
    checks.check_foreign_keys: checks_sql.ORPHANED_KEYS,
    checks.check_originals_unchanged: checks_sql.STOCK_RECONCILIATION,
    checks.audit_stored_star: checks_sql.DIMENSION_HEALTH,
    cleaning.clean_laptop_feed: cleaning_sql.CLEANED_FEED,
    cleaning.quarantine_outliers: cleaning_sql.OUTLIERS,
    cleaning.remove_outliers_strict: cleaning_sql.MAINSTREAM_LISTINGS,
    cleaning.drop_incomplete_rows: cleaning_sql.COMPLETE_LISTINGS,
    cleaning.fill_missing_labels: cleaning_sql.FILLED_LISTINGS,
    cleaning.match_error_duplicates: cleaning_sql.ERROR_COPY_ORIGINALS,
    cleaning.derive_price_bounds: cleaning_sql.TRIMMED_PRICE_BOUNDS,
    repairs.repair_units: repairs_sql.REPAIRED_UNITS,
    repairs.impute_missing_measures: repairs_sql.IMPUTED_LISTINGS,
    spelling.split_by_valid_company: spelling_sql.COMPANY_STATUS,
    spelling.company_correction_map: spelling_sql.COMPANY_CORRECTIONS,
    spelling.corrected_company_counts: spelling_sql.CORRECTED_COMPANY_COUNTS,
    spelling.company_threshold_sweep: spelling_sql.THRESHOLD_SWEEP,
    spelling.correct_company_by_similarity: spelling_sql.COMPANIES_BY_SIMILARITY,
    spelling.match_product_names: spelling_sql.CATALOGUE_MATCHES,
    spelling.product_spelling_groups: spelling_sql.SPELLING_GROUPS,
    transform.transform_laptop_feed: transform_sql.TRANSFORMED_FEED,
    transform.cleaning_funnel: transform_sql.FUNNEL,
    transform.parse_units: transform_sql.PARSED_UNITS,
    transform.split_drives: transform_sql.LISTED_DRIVES,
    dimensions.build_dimensions: dimensions_sql.DIMENSION_MEMBERS,
    dimensions.extend_cpu_dimension: dimensions_sql.EXTENDED_CPUS,
    dimensions.number_configurations: dimensions_sql.NUMBERED_CONFIGURATIONS,
    dimensions.merge_duplicate_components: dimensions_sql.REMAPPED_LAPTOPS,
    changes.upsert_laptops: changes_sql.MERGED_LAPTOPS,
    changes.upsert_change_audit: changes_sql.CHANGE_PREVIEW,
    changes.upsert_to_database: changes_sql.MERGED_LAPTOPS,
    changes.laptop_price_history: changes_sql.PRICE_HISTORY,
    prices.avg_price_by_company: prices_sql.AVERAGE_BY_COMPANY,
    prices.avg_price_by_type: prices_sql.AVERAGE_BY_TYPE,
    prices.most_expensive_laptops: prices_sql.TEN_MOST_EXPENSIVE,
    prices.cheapest_laptops: prices_sql.TEN_CHEAPEST,
    prices.price_rank_in_company: prices_sql.RANKED_IN_COMPANY,
    prices.top_ten_per_company: prices_sql.TEN_MOST_EXPENSIVE_PER_COMPANY,
    prices.cheapest_ten_per_company: prices_sql.TEN_CHEAPEST_PER_COMPANY,
    prices.company_flagships: prices_sql.FLAGSHIPS,
    prices.top_priced_type_mix: prices_sql.TYPE_MIX,
    prices.component_brand_prices: prices_sql.COMPONENT_PRICES,
    prices.storage_prices: prices_sql.PRICES_BY_STORAGE,
    inventory.answer_inventory_requests: inventory_sql.ANSWERS,
    inventory.inventory_price_order: inventory_sql.PRICE_ORDER,
    inventory.lookup_by_id: inventory_sql.LAPTOPS_BY_ID,
    inventory.lookup_by_price: inventory_sql.LAPTOPS_BY_PRICE,
    inventory.promotion_check: inventory_sql.SPENDABLE_AMOUNTS,
    inventory.promotion_pairs: inventory_sql.PAIRS_PER_AMOUNT,
    inventory.next_dearer_laptop: inventory_sql.NEXT_HIGHER_PRICED,
    inventory.next_dearer_in_company: inventory_sql.UPGRADES,
    inventory.price_range_ends: inventory_sql.RANGE_ENDS,
    inventory.price_range_summary: inventory_sql.RANGE_SUMMARY,
    inventory.laptops_within_budgets: inventory_sql.LAPTOPS_WITHIN_BUDGETS,
    topics.popular_topics: topics_sql.TOPIC_RANKING,
    topics.frequent_tag_sets: topics_sql.FREQUENT_TAG_SETS,
    topics.tag_association_rules: topics_sql.ASSOCIATION_RULES,
    topics.suggest_tags: topics_sql.SUGGESTED_TAGS,
    topics.tag_pairs: topics_sql.TAG_PAIRS,
    topics.related_tags: topics_sql.CLOSEST_TAGS,
    topics.tag_trend_by_quarter: topics_sql.QUARTERLY_TREND,
    topics.tag_answer_activity: topics_sql.ANSWER_ACTIVITY,
    topics.topic_groups: topics_sql.TOPIC_GROUPS,
    streaming_csv_intake.stream_csv_files: results_sql.LINES_PER_FILE,
    streaming_listings.stream_feed_to_star: loads_sql.LAPTOPS_FROM_FEED,
    streaming_listings.stream_daily_feed_quality: results_sql.DAILY_QUALITY,
    streaming_changes.stream_upsert_laptops: changes_sql.LAPTOPS_WITH_LAST_CHANGE,
    streaming_changes.stream_company_avg_price: results_sql.COMPANY_PRICES,
    streaming_requests.stream_answer_requests: inventory_sql.ANSWERS,
    streaming_topics.stream_tag_popularity: results_sql.MONTHLY_TAG_POPULARITY,
}

DATASETS = ("realistic", "awkward", "empty")


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, awkward_tables, empty_tables):
    """Run the selected comparisons concurrently, since a single job on small tables leaves most cores idle.

    The edge-case tables exercise the large-input code paths in a non-UTC time zone.
    """
    edge_case_session = spark.newSession()
    for key, value in {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }.items():
        edge_case_session.conf.set(key, value)
    setups = dict(
        zip(
            DATASETS,
            [
                (spark, sample_tables),
                (edge_case_session, awkward_tables),
                (spark, empty_tables),
            ],
        )
    )

    def compare(job, dataset):
        session, data_dir = setups[dataset]
        assert_matches_sql(job(session, data_dir), data_dir, REFERENCE_SQL[job])

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["job"], case["tables"]): pool.submit(compare, case["job"], case["tables"])
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", DATASETS)
def test_result_equals_sql(comparisons, job, tables):
    comparisons[job, tables].result()
