"""Readers for the Parquet input tables at `<data_dir>/<name>.parquet`, each a file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill import schemas
from shelfmill.sources.storage import Location

_BYTES_PER_READER = 32 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. Set `spread` to repartition small inputs for CPU-heavy jobs."""
    path = table_path(data_dir, name)
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(path)
    return repartition_if_small(df, path, schema.names[0]) if spread else df


def repartition_if_small(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition `df` by `key` across all cores if `path` has too few input splits to use half of them.

    Large tables already have enough splits and are never shuffled here.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = Location(spark, path).size()
    return (
        df.repartition(cores, key)
        if 2 * max(size.n_files, size.n_bytes // _BYTES_PER_READER) < cores
        else df
    )


def read_listings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the feed's row_no and listing columns, for jobs that don't need the listing timestamp."""
    return read_table(spark, data_dir, "laptop_feed", spread).select(
        schemas.NUMBERED_LISTING.names
    )
