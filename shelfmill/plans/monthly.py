"""Incremental monthly loads that checkpoint completed batches so an interrupted run can resume."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmill import schemas
from shelfmill.functions.dates import utc_year_month
from shelfmill.operators.reshaping import create_literal_df
from shelfmill.plans.cleaning import DEFAULT_BOUNDS, Bounds, CleaningRules
from shelfmill.plans.loads import ValidatedListings, judging, prepare_laptops
from shelfmill.plans.spelling import MAX_COMPANY_DISTANCE
from shelfmill.plans.star import StarStore
from shelfmill.runtime import run_concurrently, new_staging_path, staging
from shelfmill.sources.tables import read_table
from shelfmill.sources.versioned import Table

# Batch names set load order and precedence: each 'YYYY-MM' in ascending order, then undated listings.
UNDATED = "none"

_MONEY_TYPE = "decimal(24,2)"
_METRIC_COLUMNS = ("n_inserted", "n_updated", "n_stored", "avg_price")
_VERSION_SCHEMA = schemas.columns(batch=schemas.TEXT, row_no=schemas.LONG)
_BATCH_PRICE_SCHEMA = schemas.joined(
    _VERSION_SCHEMA, schemas.columns(laptop_id=schemas.LONG, price=schemas.DOUBLE)
)
_LOAD_RECORD_SCHEMA = schemas.columns(
    batch=schemas.TEXT,
    n_read=schemas.LONG,
    n_accepted=schemas.LONG,
    n_inserted=schemas.LONG,
    n_updated=schemas.LONG,
    n_stored=schemas.LONG,
    avg_price=schemas.DOUBLE,
    fingerprint=schemas.LONG,
)

# Load record rows, keyed by batch name.
BatchEntries = dict[str, dict]


class BatchProgress(NamedTuple):
    """Progress after a batch's upsert: whether it is in the load record yet, and how many batches remain."""

    batch: str
    is_recorded: bool
    n_waiting: int


class MonthlyLoad:
    """Upserts an append-only feed into the star schema at `target`, in batches of one UTC month of listed_at.

    `<target>/load_record` lists the completed batches, each with a fingerprint of its row numbers. A batch that has
    gained rows since is reloaded. Every stored laptop is versioned by batch and row_no, so late-arriving rows never
    overwrite a later month, and the store and load record end up as if the rows had arrived on time.

    Each upsert is labelled with its batch and fingerprint, so a batch interrupted after its upsert but before being
    recorded is completed, not applied twice. `<target>/load_plan` holds the load record expected after the pending
    upserts, so a restart doesn't clean that batch again, and recomputes metrics only if a batch has changed.
    """

    def __init__(self, feed: DataFrame, rules: CleaningRules, target: str):
        self._spark = feed.sparkSession
        self._feed = feed.withColumn(
            "batch", F.coalesce(utc_year_month("listed_at"), F.lit(UNDATED))
        )
        self._rules = rules
        self._store = StarStore(self._spark, target, _VERSION_SCHEMA)
        self._record = Table(self._spark, f"{target}/load_record", _LOAD_RECORD_SCHEMA)
        self._plan = Table(self._spark, f"{target}/load_plan", _LOAD_RECORD_SCHEMA)
        # Price history per laptop and batch. The load metrics need it, but the store keeps only the latest price.
        self._prices = Table(self._spark, f"{target}/batch_prices", _BATCH_PRICE_SCHEMA)

    def run(self) -> DataFrame:
        """Load every batch that is incomplete or has new rows, and return the full load record."""
        for _ in self.steps():
            pass
        return self._record.read().drop("fingerprint")

    def steps(self) -> Iterator[BatchProgress]:
        """Load the pending batches, yielding progress after each write. The caller may stop at any point.

        All pending batches are cleaned, validated and partitioned by month together, so the cost of processing
        the feed doesn't grow with the number of months, and each upsert reads only its own partition.
        """
        record, plan = run_concurrently(
            self._spark, partial(_entries, self._record), partial(_entries, self._plan)
        )
        listings = self._feed
        # The initial load processes every batch, so only later loads need to scan the feed for pending batches.
        if record or plan:
            pending = [
                entry
                for entry in _summarize_batches(self._feed)
                if not _has_matching_entry(entry, record)
            ]
            if (
                pending
                and _has_matching_entry(pending[0], plan)
                and self._store.laptops.has(_batch_label(pending[0]))
            ):
                interrupted, *pending = pending
                yield from self._finish(
                    interrupted["batch"], record, plan, len(pending)
                )
            if not pending:
                self._store.create()
                return
            listings = self._feed.filter(
                F.col("batch").isin([entry["batch"] for entry in pending])
            )

        with judging(listings, self._rules.bounds) as validated:
            yield from self._load(validated, record, plan)

    def _load(
        self, validated: ValidatedListings, record: BatchEntries, plan: BatchEntries
    ) -> Iterator[BatchProgress]:
        pending = _summarize_batches(
            validated.with_verdict,
            n_accepted=F.count_if(F.col("verdict") == "accepted"),
        )
        if not pending:
            self._store.create()
            return

        with staging(
            prepare_laptops(validated, self._rules, self._store, per=["batch"]), "batch"
        ) as laptops:
            self._store.check_laptops(laptops, per=["batch"])
            if not all(
                entry.items() <= plan.get(entry["batch"], {}).items()
                for entry in pending
            ):
                plan = self._write_plan(
                    laptops, record | {entry["batch"]: entry for entry in pending}
                )

            for position, entry in enumerate(pending, start=1):
                self._store.laptops.upsert(
                    laptops.filter(F.col("batch") == entry["batch"]),
                    _batch_label(entry),
                )
                yield from self._finish(
                    entry["batch"], record, plan, len(pending) - position
                )

    def _write_plan(self, laptops: DataFrame, batches: BatchEntries) -> BatchEntries:
        """Write and return the load record expected for `batches` once `laptops` are upserted."""
        prices = laptops.select(_BATCH_PRICE_SCHEMA.names)
        history = self._prices.read().unionByName(prices)
        metrics, _ = run_concurrently(
            self._spark,
            partial(_compute_batch_metrics, history, sorted(batches)),
            partial(self._prices.append, prices),
        )
        plan = {batch: entry | metrics[batch] for batch, entry in batches.items()}
        self._plan.replace(
            create_literal_df(self._spark, _LOAD_RECORD_SCHEMA, list(plan.values()))
        )
        return plan

    def _finish(
        self, batch: str, record: BatchEntries, plan: BatchEntries, n_pending: int
    ) -> Iterator[BatchProgress]:
        """Add an upserted batch to `record` and persist the updated load record."""
        yield BatchProgress(batch, False, n_pending)
        record[batch] = plan[batch]
        # Late rows also change later batches' metrics. Keep their fingerprints, as those batches may still be pending.
        for name, entry in record.items():
            entry.update({metric: plan[name][metric] for metric in _METRIC_COLUMNS})
        self._record.replace(
            create_literal_df(self._spark, _LOAD_RECORD_SCHEMA, list(record.values()))
        )
        yield BatchProgress(batch, True, n_pending)


def _entries(table: Table) -> BatchEntries:
    return {row.batch: row.asDict() for row in table.read().collect()}


def _summarize_batches(listings: DataFrame, **aggregates: Column) -> list[dict]:
    """Return batch, n_read, fingerprint and the named aggregates for each batch, in load order."""
    aggregates |= {
        "n_read": F.count("*"),
        "fingerprint": F.bit_xor(F.xxhash64("row_no")),
    }
    batches = listings.groupBy("batch").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return [row.asDict() for row in sorted(batches.collect())]


def _has_matching_entry(entry: dict, entries: BatchEntries) -> bool:
    """Return whether `entries` contains the batch with the same row count and fingerprint."""
    existing = entries.get(entry["batch"], {})
    return all(entry[name] == existing.get(name) for name in ("n_read", "fingerprint"))


def _batch_label(entry: dict) -> str:
    return f"{entry['batch']}_{entry['fingerprint'] % 2**64:x}"


def _compute_batch_metrics(
    history: DataFrame, batches: list[str]
) -> Mapping[str, dict]:
    """Compute each batch's insert and update counts, and the table's row count and average price after it."""
    # A laptop has one row per load of each batch, so window partitions stay small. If a batch was reloaded, its
    # price deltas sum to its latest price minus the price before the batch.
    version_window = Window.partitionBy("laptop_id").orderBy("batch", "row_no")
    changes = (
        history.withColumns(
            {
                f"replaced_{name}": F.lag(name).over(version_window)
                for name in ("batch", "price")
            }
        )
        .groupBy("batch")
        .agg(
            F.count_if(F.isnull("replaced_batch")),
            F.count_if(F.col("replaced_batch") != F.col("batch")),
            F.sum(
                F.col("price").cast(_MONEY_TYPE)
                - F.zeroifnull(F.col("replaced_price").cast(_MONEY_TYPE))
            ),
        )
    )
    deltas = defaultdict(
        lambda: (0, 0, 0), {batch: delta for batch, *delta in changes.collect()}
    )
    metrics, n_stored, price_total = {}, 0, Decimal(0)
    for batch in batches:
        n_inserted, n_updated, price_change = deltas[batch]
        n_stored = n_stored + n_inserted
        price_total = price_total + price_change
        avg_price = float(price_total / n_stored) if n_stored else None
        metrics[batch] = dict(
            n_inserted=n_inserted,
            n_updated=n_updated,
            n_stored=n_stored,
            avg_price=avg_price,
        )
    return metrics


def etl_monthly_loads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
    drill: bool = False,
) -> DataFrame:
    """Load the monthly batches that are new or have gained rows, and return the load record.

    If `drill` is set, simulate a failure by stopping once mid-batch, then resume from the persisted state.
    """
    feed = read_table(spark, data_dir, "laptop_feed")
    rules = CleaningRules.read(spark, data_dir, max_distance, bounds)
    target = output or new_staging_path(spark, "star")
    if drill:
        for progress in MonthlyLoad(feed, rules, target).steps():
            if progress.n_waiting <= 1 and not progress.is_recorded:
                break
    return MonthlyLoad(feed, rules, target).run()


def etl_resume_monthly_loads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: int = MAX_COMPANY_DISTANCE,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Run the monthly load with one simulated failure and restart, and return the load record."""
    return etl_monthly_loads(spark, data_dir, output, max_distance, bounds, drill=True)
