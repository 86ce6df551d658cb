"""Parallel reads and writes for tables in an external relational database.

Spark's JDBC sink can only append or overwrite. Upserts therefore use one Python database connection per
task and `INSERT ... ON CONFLICT`, which both PostgreSQL and SQLite support.
"""

import sqlite3
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmill.functions.numbers import round_if_floating
from shelfmill.runtime import materialize

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "string": "TEXT",
}
_ROWS_PER_STATEMENT = 500
_ROWS_PER_FETCH = 10_000
_LOCK_TIMEOUT_SECONDS = 600


@dataclass(frozen=True)
class Database:
    """A database client. `connect` opens a DB-API connection on any node; `placeholder` is its parameter marker."""

    connect: Callable[[], Any]
    placeholder: str
    max_connections: int = 16

    @classmethod
    def from_url(cls, url: str) -> "Database":
        """Create a client from `postgresql://...` (requires psycopg2 on every node) or `sqlite://<path>`."""
        if url.startswith("sqlite://"):
            return cls(
                partial(_connect_sqlite, url.removeprefix("sqlite://")),
                "?",
                max_connections=4,
            )
        if url.startswith(("postgresql://", "postgres://")):
            return cls(partial(_connect_postgres, url), "%s")
        raise ValueError(f"Unsupported kind of database: {url.partition(':')[0]}")

    def create_table(
        self,
        table: str,
        schema: StructType,
        key: str,
        foreign_keys: Mapping[str, str] | None = None,
    ) -> None:
        """Create the table if missing, with all columns NOT NULL. `foreign_keys` maps columns to referenced tables."""
        clauses = [
            f"{_quote_identifier(field.name)} {_SQL_TYPES[field.dataType.simpleString()]} NOT NULL"
            for field in schema
        ]
        clauses.append(f"PRIMARY KEY ({_quote_identifier(key)})")
        for column, parent_table in (foreign_keys or {}).items():
            clauses.append(
                f"FOREIGN KEY ({_quote_identifier(column)}) REFERENCES {_quote_identifier(parent_table)} ({_quote_identifier(column)})"
            )
        with closing(self.connect()) as connection:
            connection.cursor().execute(
                f"CREATE TABLE IF NOT EXISTS {_quote_identifier(table)} ({', '.join(clauses)})"
            )
            connection.commit()

    def upsert(self, df: DataFrame, table: str, key: str) -> int:
        """Upsert `df` (one row per key), rounding floats to 2 decimals, and return the row count.

        Tasks write disjoint, sorted key ranges, so they never contend for row locks. Every statement is
        idempotent, so task retries and reruns leave the table in the same state.
        """
        columns = [_quote_identifier(column) for column in df.columns]
        insert_clause = (
            f"INSERT INTO {_quote_identifier(table)} ({', '.join(columns)}) VALUES "
        )
        row_placeholders = f"({', '.join([self.placeholder] * len(columns))})"
        updates = ", ".join(
            f"{column} = excluded.{column}"
            for column in columns
            if column != _quote_identifier(key)
        )
        conflict_clause = f" ON CONFLICT ({_quote_identifier(key)}) DO " + (
            f"UPDATE SET {updates}" if updates else "NOTHING"
        )

        def upsert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(self.connect()) as connection:
                for batch in batches:
                    records = list(
                        zip(*(column.to_pylist() for column in batch.columns))
                    )
                    for start in range(0, len(records), _ROWS_PER_STATEMENT):
                        chunk = records[start : start + _ROWS_PER_STATEMENT]
                        statement = (
                            insert_clause
                            + ", ".join([row_placeholders] * len(chunk))
                            + conflict_clause
                        )
                        connection.cursor().execute(
                            statement, [value for record in chunk for value in record]
                        )
                    connection.commit()
                    yield pa.record_batch({"n_rows": [batch.num_rows]})

        rounded = df.select(*(round_if_floating(field) for field in df.schema))
        # Materialize first so that the sort runs at full parallelism before coalescing to the connection limit.
        ranges = materialize(
            rounded.repartitionByRange(key).sortWithinPartitions(key)
        ).coalesce(self.max_connections)
        return (
            ranges.mapInArrow(upsert_batches, "n_rows long")
            .agg(F.sum("n_rows"))
            .first()[0]
            or 0
        )

    def holds(self, table: str, key: str, value: int) -> bool:
        """Check whether the table contains a row where `key` equals `value`."""
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(
                f"SELECT 1 FROM {_quote_identifier(table)} WHERE {_quote_identifier(key)} = {self.placeholder}",
                (value,),
            )
            return bool(cursor.fetchall())

    def read(
        self, spark: SparkSession, table: str, schema: StructType, key: str
    ) -> DataFrame:
        """Read the table in parallel, partitioned into ranges of its integer `key` with balanced row counts."""
        ranges = self._key_ranges(table, key)
        query = (
            f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {_quote_identifier(table)}"
            f" WHERE {_quote_identifier(key)} BETWEEN {self.placeholder} AND {self.placeholder}"
            f" ORDER BY {_quote_identifier(key)} LIMIT {_ROWS_PER_FETCH}"
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(self.connect()) as connection:
                cursor = connection.cursor()
                for start_key, end_key in (
                    ranges[index]
                    for batch in batches
                    for index in batch["id"].to_pylist()
                ):
                    while start_key <= end_key:
                        cursor.execute(query, (start_key, end_key))
                        records = cursor.fetchall()
                        if not records:
                            break
                        yield pa.record_batch(list(zip(*records)), schema=arrow_schema)
                        start_key = records[-1][schema.names.index(key)] + 1

        return spark.range(len(ranges), numPartitions=max(len(ranges), 1)).mapInArrow(
            fetch_ranges, schema
        )

    def _key_ranges(self, table: str, key: str) -> list[tuple[int, int]]:
        """Return the inclusive key range for each connection, computed in the database using the key's index."""
        bucket_expr = (
            f"ntile({self.max_connections}) OVER (ORDER BY {_quote_identifier(key)})"
        )
        bucket_query = f"SELECT {_quote_identifier(key)} AS id, {bucket_expr} AS part FROM {_quote_identifier(table)}"
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(
                f"SELECT min(id), max(id) FROM ({bucket_query}) AS parts GROUP BY part"
            )
            return cursor.fetchall()


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _connect_sqlite(path: str) -> sqlite3.Connection:
    connection = sqlite3.connect(
        path, timeout=_LOCK_TIMEOUT_SECONDS, isolation_level="IMMEDIATE"
    )
    connection.execute("PRAGMA foreign_keys = ON")
    return connection


def _connect_postgres(url: str) -> Any:
    try:
        import psycopg2
    except ImportError as error:
        raise RuntimeError(
            "Install psycopg2 on every machine to write to PostgreSQL."
        ) from error
    return psycopg2.connect(url)
