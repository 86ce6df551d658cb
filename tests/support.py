"""Test helpers for building small tables and comparing results."""

import csv
import io
import itertools
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmill import schemas
from shelfmill.sources.storage import Location

# Force large-data query plans on small inputs: disable auto-broadcast joins and keep multiple shuffle partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

# A synthetic listing that passes every validation rule; tests override individual fields.
VALID_LISTING = {
    "company": "Obrix",
    "product": "Plume 14",
    "type_name": "Everyday",
    "inches": 14.0,
    "screen_resolution": "Full HD 1920x1080",
    "cpu": "Zelqor Pulsar k5 2.5GHz",
    "ram": "8GB",
    "memory": "240GB NVMe",
    "gpu": "Marvok Cindra R 500",
    "opsys": "Orvane 11",
    "weight": "1.5kg",
    "price_euros": 799.0,
}


def listing(row_no, **changes):
    return {"row_no": row_no, "laptop_id": row_no, **VALID_LISTING, **changes}


def frame(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. `schema` is a StructType, a DDL string or an input table name."""
    if isinstance(schema, str):
        schema = schemas.TABLES.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_csv_bytes(listings, line_end="\n"):
    """Serialize listings as Latin-1 CSV with a header row."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, schemas.LISTING.names, extrasaction="ignore", lineterminator=line_end
    )
    writer.writeheader()
    writer.writerows(listings)
    return buffer.getvalue().encode("latin-1")


def write_parquet(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table])), path
    )


def write_tables(folder, **rows):
    """Write all input tables to `folder`. Tables not supplied in `rows` are written empty."""
    for table in schemas.TABLES:
        write_parquet(f"{folder}/{table}.parquet", table, rows.get(table, []))
    return str(folder)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns, f"{result_df.columns} != {columns}"
    assert_rows(result_df, rows)


def assert_rows(result_df, expected):
    """Assert that rows match in any order, treating NaNs as equal and tolerating floating-point rounding error."""
    actual, expected = (
        sorted(map(_normalize_to_utc, rows), key=_sort_key)
        for rows in (result_df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_to_utc(row):
    return tuple(
        value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for value in row
    )


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted


def levenshtein(left, right):
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        row = [i]
        for j, b in enumerate(right):
            row.append(
                min(previous_row[j] + (a != b), previous_row[j + 1] + 1, row[j] + 1)
            )
        previous_row = row
    return previous_row[-1]


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def values(rows, column=None):
    """Collect the values of `column` (default: the first column), sorted with nulls first."""
    column_values = [row[column or 0] for row in rows.collect()]
    return sorted(column_values, key=lambda value: (value is not None, value))


def as_dict(rows, key_column, value_column):
    return {row[key_column]: row[value_column] for row in rows.collect()}


def assert_dataframes_equal(left_df, right_df):
    assert_rows(left_df, right_df.select(left_df.columns).collect())


def get_physical_plan(rows):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def get_partition_sizes(rows):
    return [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopped_before_commit(folder, n_commits=0):
    """Allow `n_commits` commits to the table at `folder`, then fail the next one after its data files are written."""
    original_touch = Location.touch
    commit_counter = itertools.count()

    def touch_or_crash(marker):
        if f"{folder}/" in marker.path and next(commit_counter) >= n_commits:
            raise SimulatedCrash(marker.path)
        original_touch(marker)

    with mock.patch.object(Location, "touch", touch_or_crash), pytest.raises(
        Exception, match="_COMMITTED"
    ):
        yield
