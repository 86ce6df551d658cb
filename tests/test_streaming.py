"""Streams restarted after a mid-batch failure produce the same results as an uninterrupted run."""

from datetime import UTC, datetime
from unittest import mock

import pytest

from shelfmill import schemas
from shelfmill.plans import changes_sql, inventory_sql, loads_sql
from shelfmill.plans.inventory import Inventory
from shelfmill.plans.star import StarStore
from shelfmill.sources.versioned import Quarantine
from shelfmill.streaming import (
    changes,
    csv_intake,
    listings,
    requests,
    results_sql,
    topics,
)
from shelfmill.streaming.batches import read_parquet_stream
from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_csv_bytes,
    frame,
    listing,
    get_physical_plan,
    stopped_before_commit,
    read_table_rows,
    values,
    write_parquet,
)

# Each job fails on the last table it writes in its second batch: (table, successful commits, expected result SQL).
CRASH_POINTS = {
    csv_intake.stream_csv_files: ("tallies", 1, results_sql.LINES_PER_FILE),
    listings.stream_feed_to_star: ("laptop", 2, loads_sql.LAPTOPS_FROM_FEED),
    listings.stream_daily_feed_quality: ("daily_quality", 1, results_sql.DAILY_QUALITY),
    changes.stream_upsert_laptops: (
        "quarantine/changes",
        1,
        changes_sql.LAPTOPS_WITH_LAST_CHANGE,
    ),
    changes.stream_company_avg_price: ("company_prices", 2, results_sql.COMPANY_PRICES),
    requests.stream_answer_requests: ("answers", 1, inventory_sql.ANSWERS),
    topics.stream_tag_popularity: (
        "tag_popularity",
        2,
        results_sql.MONTHLY_TAG_POPULARITY,
    ),
}


@pytest.mark.parametrize("job", CRASH_POINTS, ids=lambda job: job.__name__)
def test_recovers_from_mid_batch_failure(spark, awkward_tables, tmp_path, job):
    table, n_commits, expected_sql = CRASH_POINTS[job]
    with stopped_before_commit(tmp_path / table, n_commits):
        job(spark, awkward_tables, str(tmp_path))
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 1
    assert_matches_sql(
        job(spark, awkward_tables, str(tmp_path)), awkward_tables, expected_sql
    )


def test_late_listing_preserves_newer_record_and_surrogate_keys(spark, rules, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "star")
    batches = [
        [listing(5, laptop_id=1, price_euros=500.0)],
        [
            listing(3, laptop_id=1, cpu="Aaron One 1GHz"),
            listing(4, laptop_id=2, cpu="Aaron One 1GHz"),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        write_parquet(landing_dir / f"{batch_id}.parquet", "laptop_feed", rows)
        stream = read_parquet_stream(spark, landing_dir, schemas.TABLES["laptop_feed"])
        listings.start_load(stream, rules, output_dir).awaitTermination()

    star = StarStore.open(spark, output_dir).read()
    laptops_df = star.with_parts(star.laptops).select(
        "laptop_id", "price", "cpu_id", "cpu_brand"
    )
    assert_rows(laptops_df, [(1, 500.0, 1, "Zelqor"), (2, 799.0, 2, "Aaron")])


def test_requests_are_not_reprocessed_after_checkpoint_loss(
    spark, awkward_tables, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    write_parquet(
        landing_dir / "0.parquet",
        "lookup_requests",
        read_table_rows(awkward_tables, "lookup_requests"),
    )
    stream = read_parquet_stream(spark, landing_dir, schemas.TABLES["lookup_requests"])
    inventory = Inventory.read(spark, awkward_tables)
    for attempt in range(2):
        requests.start_answering(stream, inventory, str(output_dir)).awaitTermination()
        (output_dir / "progress").rename(tmp_path / f"lost-{attempt}")
    assert_matches_sql(
        requests.get_answer_log(spark, str(output_dir)).read(),
        awkward_tables,
        inventory_sql.ANSWERS,
    )


def test_request_batches_use_adaptive_query_execution(spark, tmp_path):
    inventory_rows = [
        {"row_no": 1, "laptop_id": 7, "price": 500},
        {"row_no": 2, "laptop_id": 8, "price": 900},
    ]
    inventory = Inventory(frame(spark, "inventory", inventory_rows))
    edge_case_requests = [
        {"request_id": 1, "kind": "id", "laptop_id": 7},
        {"request_id": 1, "kind": "id", "laptop_id": 7, "amount": 3},
        {"request_id": 2, "kind": "id"},
        {"request_id": 3, "kind": "range", "max_price": 900},
        {"request_id": 4, "kind": "promotion", "amount": 1_400},
        {"request_id": 5, "amount": 500},
        {"kind": "above", "amount": 500},
    ]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    # The second batch contains only retries, so it has no new requests to answer.
    for batch_id in range(2):
        write_parquet(
            landing_dir / f"{batch_id}.parquet",
            "lookup_requests",
            edge_case_requests * 2,
        )
    stream = read_parquet_stream(
        spark, landing_dir, schemas.TABLES["lookup_requests"], files_per_batch=1
    )
    with mock.patch.object(inventory, "answer", wraps=inventory.answer) as answer_spy:
        requests.start_answering(stream, inventory, output_dir).awaitTermination()

    plans = [
        get_physical_plan(call.args[0].groupBy("kind").count())
        for call in answer_spy.call_args_list
    ]
    assert ["AdaptiveSparkPlan" in plan for plan in plans] == [True, True]
    expected = [
        (1, "id", True, 7, None),
        (2, "id", False, None, None),
        (3, "range", True, None, 8),
        (4, "promotion", True, None, None),
        (5, None, False, None, None),
        (None, "above", True, 8, None),
    ]
    assert_rows(requests.get_answer_log(spark, output_dir).read(), expected)


def test_request_deduplication_is_reused_across_lookups(spark, as_if_large):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    inventory = Inventory(
        frame(spark, "inventory", [{"row_no": 1, "laptop_id": 7, "price": 500}])
    )
    duplicated_requests = 2 * [
        {"request_id": 1, "kind": "id", "laptop_id": 7},
        {"request_id": 2, "kind": "price", "amount": 500},
        {"request_id": 3},
    ]
    requests_df = frame(spark, "lookup_requests", duplicated_requests)
    answers_df = inventory.answer(
        requests_df.mapInArrow(count_rows, requests_df.schema)
    )
    assert_rows(
        answers_df,
        [
            (1, "id", True, 7, None),
            (2, "price", True, 7, None),
            (3, None, False, None, None),
        ],
    )
    # The input is scanned twice: once for ID lookups and once for price lookups.
    assert rows_read.value == 2 * len(duplicated_requests)


def test_batch_updates_only_affected_state_and_aggregates(spark, tmp_path):
    def make_post(post_id, tag, year):
        timestamps = {
            "created_at": datetime(2020, 1, 1, tzinfo=UTC),
            "fetched_at": datetime(year, 1, 1, tzinfo=UTC),
        }
        return {
            "post_id": post_id,
            "post_type": "question",
            "tags": [tag],
            "view_count": 2**53 + 1,
        } | timestamps

    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    history = [make_post(n * 10**6, f"tag {n}", 2021) for n in range(-25, 25)]
    updates = [
        make_post(0, "newer", 2022),
        make_post(0, "newest", 2023),
        make_post(10**6, "late", 1969),
        history[0],
    ]
    for batch_id, rows in enumerate([history, updates]):
        write_parquet(landing_dir / f"{batch_id}.parquet", "posts", rows)
        query = topics.start_tag_popularity(
            read_parquet_stream(spark, landing_dir, schemas.TABLES["posts"]), output_dir
        )
        query.awaitTermination()

    (state,) = query.lastProgress.stateOperators
    assert (
        query.lastProgress.numInputRows,
        state.numRowsUpdated,
        state.numRowsTotal,
    ) == (4, 1, 50)
    popularity_table = topics.tag_popularity(spark, output_dir)
    deltas_df = spark.read.parquet(popularity_table.folders()[-1]).drop("month_start")
    assert_rows(deltas_df, [("tag 0", -1, -(2**53) - 1), ("newest", 1, 2**53 + 1)])
    assert set(values(popularity_table.read())) == {
        "newest",
        *(f"tag {n}" for n in range(-25, 25) if n),
    }


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    # Each file ends with a synthetic, deliberately truncated line.
    for name, ids in [("z.csv", [1, 2]), ("a.csv", [3])]:
        (landing_dir / name).write_bytes(
            to_csv_bytes(listing(n, company="Ulmaré", price_euros=n) for n in ids)
            + b"cut\n"
        )
        ingestor = csv_intake.CsvIngestor(spark, output_dir)
        ingestor.watch(str(landing_dir)).awaitTermination()

    assert [row[1:3] for row in sorted(ingestor.listings.read().collect())] == [
        (n, "Ulmaré") for n in (1, 2, 3)
    ]
    assert values(Quarantine(spark, output_dir, "lines").read(), "line_no") == [3, 4]
    assert_rows(ingestor.files(), [("z.csv", 4, 2, 1, 2.0), ("a.csv", 3, 1, 1, 3.0)])
