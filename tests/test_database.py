"""Tests for relational database upserts, using SQLite files."""

import json
import sqlite3
from contextlib import closing
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfmill import schemas
from shelfmill.plans import changes, changes_sql
from shelfmill.sources.database import Database
from tests.support import assert_matches_sql, assert_rows, frame, get_partition_sizes

SCHEMA = schemas.columns(key=schemas.LONG, text=schemas.TEXT, price=schemas.DOUBLE)


@pytest.fixture
def database(tmp_path):
    return Database.from_url(f"sqlite://{tmp_path}/test.sqlite")


def test_upsert_inserts_updates_and_rounds_values(spark, database):
    for _ in range(2):
        database.create_table('odd "name"', SCHEMA, "key")
    database.upsert(
        frame(spark, SCHEMA, [(-(2**63), "old", 1.0), (2**63 - 1, "kept", 2.0)]),
        'odd "name"',
        "key",
    )
    n_upserted = database.upsert(
        frame(spark, SCHEMA, [(-(2**63), "it's; 100%", 1.850000023)]),
        'odd "name"',
        "key",
    )
    assert n_upserted == 1
    stored_df = database.read(spark, 'odd "name"', SCHEMA, "key")
    assert_rows(stored_df, [(-(2**63), "it's; 100%", 1.85), (2**63 - 1, "kept", 2.0)])


def test_read_balances_partitions_for_skewed_keys(spark, database):
    database.create_table("items", SCHEMA, "key")
    assert database.read(spark, "items", SCHEMA, "key").isEmpty()
    database.upsert(
        frame(spark, SCHEMA, [(key, "x", 1.0) for key in [*range(99), 10**15]]),
        "items",
        "key",
    )
    assert get_partition_sizes(database.read(spark, "items", SCHEMA, "key")) == [25] * 4


def test_upsert_is_idempotent_when_tasks_retry_after_commit(
    spark, tmp_path, as_if_large
):
    path = f"{tmp_path}/test.sqlite"

    class FlakyConnection(sqlite3.Connection):
        def commit(self):
            super().commit()
            if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost after the commit")

    database = Database(
        lambda: sqlite3.connect(path, timeout=60, factory=FlakyConnection), "?"
    )
    database.create_table("items", SCHEMA, "key")
    df = spark.range(3_000).select(
        F.col("id").alias("key"), F.lit("x").alias("text"), F.lit(1.0).alias("price")
    )
    assert database.upsert(df, "items", "key") == 3_000
    with closing(sqlite3.connect(path)) as connection:
        assert connection.execute(
            "SELECT count(*), sum(price) FROM items"
        ).fetchall() == [(3_000, 3_000.0)]


def test_rerun_upserts_only_changes_and_constraints_are_enforced(
    spark, awkward_tables, database, tmp_path, monkeypatch
):
    upsert_counts = {}
    original_upsert = Database.upsert
    monkeypatch.setattr(
        Database,
        "upsert",
        lambda *args: upsert_counts.update({args[2]: original_upsert(*args)}),
    )
    for _ in range(2):
        stored_df = changes.upsert_to_database(
            spark, awkward_tables, str(tmp_path), database
        )
    assert (
        upsert_counts["laptop"]
        == changes.upsert_change_audit(spark, awkward_tables).count()
        < stored_df.count()
    )
    assert_matches_sql(stored_df, awkward_tables, changes_sql.MERGED_LAPTOPS)
    with closing(database.connect()) as connection:
        for invalid_assignment in (
            "cpu_id = 77",
            "gpu_id = 77",
            "screen_id = 77",
            "company = NULL",
            "laptop_id = 0",
        ):
            with pytest.raises(sqlite3.IntegrityError):
                connection.execute(f"UPDATE laptop SET {invalid_assignment}")


def test_generates_expected_postgresql_statements(spark, tmp_path):
    def record_statement(statement, parameters=()):
        with open(tmp_path / "statements", "a") as log:
            print(json.dumps([statement, parameters]), file=log)

    def fake_connect():
        cursor = SimpleNamespace(execute=record_statement)
        return SimpleNamespace(
            cursor=lambda: cursor,
            commit=lambda: record_statement("COMMIT"),
            close=lambda: None,
        )

    database = Database(
        fake_connect, Database.from_url("postgresql://example.invalid/shop").placeholder
    )
    database.create_table("items", SCHEMA, "key")
    database.upsert(
        frame(spark, SCHEMA, [(2, "100%", 1.005), (1, "it's", 2.0)]), "items", "key"
    )
    create_sql = (
        'CREATE TABLE IF NOT EXISTS "items" ("key" BIGINT NOT NULL, "text" TEXT NOT NULL,'
        ' "price" DOUBLE PRECISION NOT NULL, PRIMARY KEY ("key"))'
    )
    upsert_sql = (
        'INSERT INTO "items" ("key", "text", "price") VALUES (%s, %s, %s), (%s, %s, %s)'
        ' ON CONFLICT ("key") DO UPDATE SET "text" = excluded."text", "price" = excluded."price"'
    )
    recorded = list(map(json.loads, (tmp_path / "statements").read_text().splitlines()))
    assert recorded == [
        [create_sql, []],
        ["COMMIT", []],
        [upsert_sql, [1, "it's", 2.0, 2, "100%", 1.01]],
        ["COMMIT", []],
    ]


def test_rejects_unsupported_scheme_without_leaking_url():
    # The URL and password are dummy test values.
    with pytest.raises(ValueError, match="mysql$"):
        Database.from_url("mysql://someone:not-a-password@example.invalid/shop")
