"""CSV exports that round-trip losslessly through Spark's built-in CSV source."""

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmill.functions.numbers import is_floating
from shelfmill.sources.storage import Location

TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"
# Quoted line breaks make a file unsplittable, so keep each file small enough for a single task to read.
_MAX_RECORDS_PER_FILE = 2_000_000
# Escape quotes by doubling them and treat backslashes as literals, as spreadsheets and pandas expect.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


def export_csv(
    rows: DataFrame,
    folder: str,
    prefix: str,
    single_file: bool = False,
    compression: str = "none",
    exact: bool = False,
) -> str:
    """Write `rows` as CSV with a header to `<folder>/<prefix>_<UTC time>` and return that path.

    The export is a directory of part files written in parallel. With `single_file`, meant for small tables, one
    task writes `<prefix>_<UTC time>.csv` instead. Existing exports are preserved. Null, NaN and '' are all written
    as empty fields, unless `exact` is set to distinguish them.
    """
    spark = rows.sparkSession
    if not exact:
        float_columns = [field.name for field in rows.schema if is_floating(field)]
        rows = rows.withColumns(
            {name: F.nanvl(name, F.lit(None)) for name in float_columns}
        )
    writer = (rows.repartition(1) if single_file else rows).write.options(
        **_DIALECT,
        **_FAST_GZIP,
        compression=compression,
        emptyValue='""' if exact else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
        maxRecordsPerFile=0 if single_file else _MAX_RECORDS_PER_FILE,
    )
    path = _unused_path(spark, folder, prefix)
    if not single_file:
        writer.csv(path)
        return path

    staging_dir = Location(spark, f"{folder}/_writing-{uuid.uuid4().hex}")
    try:
        writer.csv(staging_dir.path)
        (part_file,) = staging_dir.glob("part-*")
        path += part_file[part_file.rindex(".csv") :]
        Location(spark, part_file).move_to(Location(spark, path))
    finally:
        staging_dir.remove()
    return path


def read_export(
    spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the output of `export_csv`, failing on any record that doesn't match the schema."""
    # Spark reads a quoted empty string as null by default, so set nullValue to a sentinel absent from the data.
    return read_csv(
        spark,
        path,
        schema,
        encoding=encoding,
        lineSep="\n",
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: object
) -> DataFrame:
    """Read CSV files with a header, allowing multiline quoted fields. Types are inferred if `schema` is omitted.

    `options` are passed to Spark's reader, for example `encoding='ISO-8859-1'`.
    """
    reader = spark.read.options(
        **{**_DIALECT, "multiLine": True, "inferSchema": schema is None, **options}
    )
    return reader.csv(str(path), schema=schema)


def _unused_path(spark: SparkSession, folder: str, prefix: str) -> str:
    while True:
        name = f"{prefix}_{datetime.now(timezone.utc).strftime(TIMESTAMP_FORMAT)}"
        if not Location(spark, folder).glob(f"{name}*"):
            return f"{folder}/{name}"
        time.sleep(0.2)
