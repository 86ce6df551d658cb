"""Apply full-row changes to the stored laptops, either in the star store or in an external database."""

from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill import schemas
from shelfmill.functions.logic import all_matching_labels
from shelfmill.functions.numbers import round_if_floating
from shelfmill.operators.constraints import fingerprint, with_rejection_reason
from shelfmill.operators.ordering import (
    SortedRows,
    latest_per_key,
    max_before,
    min_after,
)
from shelfmill.operators.reshaping import create_single_row_df
from shelfmill.plans.star import DIMENSIONS, LAPTOP_TABLE, MEASURES, Star, StarStore
from shelfmill.runtime import run_concurrently, new_staging_path, materialize
from shelfmill.sources.database import Database
from shelfmill.sources.storage import Location
from shelfmill.sources.tables import read_table
from shelfmill.sources.versioned import Quarantine

DATABASE_SETTING = "spark.shelfmill.database.url"
# For each laptop, the latest change takes precedence. Ties are broken by the highest change_id.
CHANGE_VERSION_SCHEMA = schemas.columns(
    changed_at=schemas.INSTANT, change_id=schemas.LONG
)
# Database control table that records the fingerprint of each stored laptop table that has been fully loaded.
_SEEDS = "laptop_seed"
_SEED = schemas.columns(fingerprint=schemas.LONG)


def validate_changes(changes: DataFrame, star: Star) -> tuple[DataFrame, DataFrame]:
    """Split changes into accepted and rejected rows. Rejected rows include a `reason` column.

    A change is rejected if it has a null value, a non-finite measure, or a foreign key with no dimension row.
    """
    validated = with_rejection_reason(changes, MEASURES, star.parents)
    is_accepted = F.col("reason") == ""
    return validated.filter(is_accepted).drop("reason"), validated.filter(~is_accepted)


def get_latest_changes(accepted: DataFrame) -> DataFrame:
    """Return the latest change for each laptop, with measures rounded to 2 decimal places."""
    latest = latest_per_key(accepted, ["laptop_id"], CHANGE_VERSION_SCHEMA.names)
    return latest.select(*(round_if_floating(field) for field in latest.schema))


def apply_changes(changes: DataFrame, store: StarStore) -> DataFrame:
    """Merge changes into the store's laptop table, quarantine invalid changes, and return the merged table."""
    accepted, rejected = validate_changes(changes, store.read())
    merged, _ = run_concurrently(
        store.spark,
        lambda: store.laptops.merge(get_latest_changes(accepted)),
        lambda: Quarantine(store.spark, store.path, "changes").append(rejected),
    )
    return merged


def preview_changes(changes: DataFrame, star: Star) -> DataFrame:
    """Dry-run `apply_changes`: return the outcome and changed columns for each laptop with an accepted change."""
    accepted, _ = validate_changes(changes, star)
    change_counts = accepted.groupBy("laptop_id").agg(
        F.count_distinct("change_id").alias("n_changes")
    )
    stored = star.laptops.select(
        "laptop_id", F.struct(schemas.LAPTOP.names).alias("old")
    )
    joined = (
        get_latest_changes(accepted)
        .join(change_counts, "laptop_id")
        .join(stored, "laptop_id", "left")
    )

    changed_columns = all_matching_labels(
        {name: F.col(name) != F.col(f"old.{name}") for name in schemas.LAPTOP.names}
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(changed_columns == "", "unchanged")
        .otherwise("changed")
    )
    return joined.select(
        "laptop_id",
        "change_id",
        "n_changes",
        outcome.alias("outcome"),
        changed_columns.alias("changed_columns"),
        F.col("old.price").alias("old_price"),
        F.col("price").alias("new_price"),
    )


def build_price_history(changes: DataFrame, star: Star) -> DataFrame:
    """Build each laptop's SCD Type 2 price history, with valid_from, valid_to, change_id and previous_price.

    The stored price has a null valid_from and the current price has a null valid_to. Changes that keep the same
    price don't start a new period. For changes with the same timestamp, only the highest change_id is used.
    """
    accepted, _ = validate_changes(changes, star)
    price_updates = accepted.groupBy(
        "laptop_id", F.col("changed_at").alias("valid_from")
    ).agg(
        F.round(F.max_by("price", "change_id"), 2).alias("price"),
        F.max("change_id").alias("change_id"),
    )
    prices = price_updates.unionByName(
        star.laptops.select("laptop_id", "price"), allowMissingColumns=True
    )
    previous_price = F.col("previous.price")
    starts_period = ~previous_price.eqNullSafe(F.col("price"))
    # Avoid a window partitioned by laptop_id, since changes may be heavily skewed towards one laptop.
    periods = (
        SortedRows.of(prices, ["laptop_id", "valid_from"])
        .with_running(
            ["laptop_id"], previous=max_before(F.struct("valid_from", "price"))
        )
        .with_running(
            ["laptop_id"],
            valid_to=min_after(F.when(starts_period, F.col("valid_from"))),
        )
    )
    return periods.rows.filter(starts_period).select(
        "laptop_id",
        "price",
        "valid_from",
        "valid_to",
        "change_id",
        previous_price.alias("previous_price"),
    )


def create_database_tables(database: Database) -> None:
    """Create the four tables with primary key, NOT NULL and foreign key constraints, if they don't exist."""
    for dimension, schema in DIMENSIONS.items():
        database.create_table(dimension.name, schema, dimension.id)
    foreign_keys = {dimension.id: dimension.name for dimension in DIMENSIONS}
    database.create_table(LAPTOP_TABLE, schemas.LAPTOP, "laptop_id", foreign_keys)


def write_to_database(star: Star, database: Database) -> None:
    """Create the four tables in `database` if they don't exist, then upsert the dimensions followed by the laptops."""
    create_database_tables(database)
    upsert_tasks = (
        partial(database.upsert, df, table.name, table.id)
        for table, df in star.dimensions.items()
    )
    run_concurrently(star.laptops.sparkSession, *upsert_tasks)
    database.upsert(
        star.laptops.select(schemas.LAPTOP.names), LAPTOP_TABLE, "laptop_id"
    )


def read_from_database(spark: SparkSession, database: Database) -> Star:
    """Read the star schema written by `write_to_database`, so price analyses can run on the serving data."""
    dimensions = {
        table: database.read(spark, table.name, schema, table.id)
        for table, schema in DIMENSIONS.items()
    }
    return Star(
        database.read(spark, LAPTOP_TABLE, schemas.LAPTOP, "laptop_id"), dimensions
    )


def get_configured_database(spark: SparkSession, output: str) -> Database:
    """Return the database at `spark.shelfmill.database.url`, defaulting to SQLite in a mounted `output` directory."""
    url = spark.conf.get(DATABASE_SETTING, None)
    if url is None:
        db_file = Location(spark, f"{output}/laptops.sqlite")
        parsed_url = urlparse(db_file.path)
        if parsed_url.scheme not in ("", "file"):
            raise RuntimeError(
                f"Set {DATABASE_SETTING}: a database file cannot lie in {output}."
            )
        if not db_file.exists():
            db_file.touch()
        url = f"sqlite://{parsed_url.path}"
    return Database.from_url(url)


def upsert_laptops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the pending changes to a copy of the stored laptops, and return the merged table."""
    store = StarStore(spark, output or new_staging_path(spark, "star"))
    store.create(Star.read(spark, data_dir))
    return apply_changes(read_table(spark, data_dir, "laptop_changes"), store)


def upsert_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which laptops the upsert would insert, update or leave unchanged."""
    return preview_changes(
        read_table(spark, data_dir, "laptop_changes"), Star.read(spark, data_dir)
    )


def laptop_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each laptop's prices and their validity periods, from the stored price through the pending changes."""
    return build_price_history(
        read_table(spark, data_dir, "laptop_changes"), Star.read(spark, data_dir)
    )


def upsert_to_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Upsert the stored star schema, with pending changes applied, into a database and return its laptop table.

    The first run is a full load. Changes are merged before writing, so each laptop is written once and readers never
    see a stale row. After a successful full load, runs on the same stored laptops write only the changes.
    """
    output = output or new_staging_path(spark, "database")
    database = database or get_configured_database(spark, output)
    star = Star.read(spark, data_dir)
    accepted, rejected = validate_changes(
        read_table(spark, data_dir, "laptop_changes"), star
    )
    latest_changes, seed_fingerprint, _ = run_concurrently(
        spark,
        lambda: materialize(get_latest_changes(accepted).select(schemas.LAPTOP.names)),
        lambda: int(star.laptops.agg(fingerprint(schemas.LAPTOP.names)).first()[0] or 0)
        % 2**63,
        lambda: Quarantine(spark, output, "changes").append(rejected),
    )
    database.create_table(_SEEDS, _SEED, "fingerprint")
    if database.holds(_SEEDS, "fingerprint", seed_fingerprint):
        write_to_database(Star(latest_changes, star.dimensions), database)
    else:
        laptops = star.laptops.join(
            latest_changes, "laptop_id", "left_anti"
        ).unionByName(latest_changes)
        write_to_database(Star(laptops, star.dimensions), database)
        database.upsert(
            create_single_row_df(spark, _SEED, seed_fingerprint), _SEEDS, "fingerprint"
        )
    return read_from_database(spark, database).laptops
