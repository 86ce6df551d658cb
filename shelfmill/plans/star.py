"""The serving star schema: a laptop fact table with CPU, GPU and screen dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmill import schemas
from shelfmill.functions.text import (
    split_brand_model_speed,
    split_first_word,
    split_last_token,
)
from shelfmill.operators.constraints import enforce_constraints
from shelfmill.operators.dimensions import Dimension, DimensionMembers
from shelfmill.operators.joins import Lookup, star_join
from shelfmill.runtime import run_concurrently
from shelfmill.sources.tables import read_table
from shelfmill.sources.versioned import KeyedTable, Table

CPU = Dimension(
    "cpu",
    "cpu_id",
    "cpu",
    ("cpu_brand", "cpu_model", "cpu_speed"),
    split_brand_model_speed,
)
GPU = Dimension("gpu", "gpu_id", "gpu", ("gpu_brand", "gpu_model"), split_first_word)
SCREEN = Dimension(
    "screen_resolution",
    "screen_id",
    "screen_resolution",
    ("screen_type", "screen_size"),
    split_last_token,
)
DIMENSIONS = {CPU: schemas.CPU, GPU: schemas.GPU, SCREEN: schemas.SCREEN}

LAPTOP_TABLE = "laptop"
MEASURES = ("inches", "weight_kg", "price")
COMPONENT_COLUMNS = [
    name
    for dimension, schema in DIMENSIONS.items()
    for name in schema.names
    if name != dimension.id
]
DETAIL_COLUMNS = ["laptop_id", *schemas.LAPTOP_ATTRIBUTES.names, *COMPONENT_COLUMNS]


@dataclass(frozen=True)
class Star:
    """A snapshot of the laptop fact table and its three dimensions."""

    laptops: DataFrame
    dimensions: Mapping[Dimension, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Read the star schema from the stored_* input tables."""
        load_table = partial(read_table, spark, data_dir)
        dimensions = {
            CPU: load_table("stored_cpus"),
            GPU: load_table("stored_gpus"),
            SCREEN: load_table("stored_screens"),
        }
        return cls(load_table("stored_laptops"), dimensions)

    @property
    def parents(self) -> dict[str, DataFrame]:
        """The dimension table referenced by each foreign key."""
        return {dimension.id: df for dimension, df in self.dimensions.items()}

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All four tables keyed by name, dimensions first."""
        return {dimension.name: df for dimension, df in self.dimensions.items()} | {
            LAPTOP_TABLE: self.laptops
        }

    def with_parts(self, laptops: DataFrame, how: str = "inner") -> DataFrame:
        """Join dimension attributes to `laptops`. Small dimensions are broadcast; hot keys of large ones are salted."""
        return star_join(laptops, self.parents, how).select(
            *laptops.columns, *COMPONENT_COLUMNS
        )

    def detail(self) -> DataFrame:
        """Return denormalized laptops, with dimension attributes in place of foreign keys."""
        return self.with_parts(self.laptops).select(DETAIL_COLUMNS)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query over the tables laptop, cpu, gpu and screen_resolution.

        The names are CTEs scoped to the query. Session tables or views with these names are neither read nor modified.
        """
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in self.tables
        )
        escaped_query = query.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")
        return self.laptops.sparkSession.sql(
            f"WITH {ctes} (\n{escaped_query}\n)", **self.tables
        )


class StarStore:
    """A star schema stored as four tables in one directory.

    Dimensions are append-only and written before the laptops that reference them, so referential integrity
    always holds and an interrupted load can be rerun safely. Constraints are validated on the written
    files before they are committed to a table.

    By default, the last write wins. With `version` columns, which are stored on each laptop row,
    the highest version wins regardless of arrival order.
    """

    def __init__(
        self, spark: SparkSession, path: str, version: StructType | None = None
    ):
        version = version or schemas.columns()
        self.spark = spark
        self.path = str(path)
        laptop_schema = schemas.joined(schemas.LAPTOP, version)
        self.laptops = KeyedTable(
            spark, f"{path}/{LAPTOP_TABLE}", laptop_schema, "laptop_id", version.names
        )
        self.dimensions = {
            dimension: Table(spark, f"{path}/{dimension.name}", schema)
            for dimension, schema in DIMENSIONS.items()
        }

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StarStore":
        """Open an existing store, inferring its version columns from the stored schema."""
        schema = Table(spark, f"{path}/{LAPTOP_TABLE}").read().schema
        return cls(
            spark,
            path,
            StructType(
                [field for field in schema if field.name not in schemas.LAPTOP.names]
            ),
        )

    def create(self, initial: Star | None = None) -> None:
        """Create any missing tables, either empty or seeded from `initial`."""
        tasks = [partial(self.laptops.create, initial and initial.laptops)]
        for dimension, table in self.dimensions.items():
            tasks.append(
                partial(table.create, initial and initial.dimensions[dimension])
            )
        run_concurrently(self.spark, *tasks)

    def read(self) -> Star:
        """Read the current snapshot.

        Laptops are read first so every foreign key resolves, since their dimension rows were committed before them.
        """
        laptops = self.laptops.read()
        return Star(
            laptops,
            {dimension: table.read() for dimension, table in self.dimensions.items()},
        )

    def add_members(self, source_values: Lookup) -> dict[str, Lookup]:
        """Append new dimension members from a `distinct_texts` result, and return key lookups for all its values."""
        existing = {
            dimension: table.read() for dimension, table in self.dimensions.items()
        }
        members = DimensionMembers(existing, source_values)

        def append_members(dimension: Dimension) -> None:
            self.dimensions[dimension].append(
                members.new_rows(dimension),
                check=lambda df: enforce_constraints(
                    existing[dimension].union(df), [dimension.id]
                ),
            )

        append_tasks = (
            partial(append_members, dimension)
            for dimension in existing
            if members.has_new(dimension)
        )
        key_lookups, *_ = run_concurrently(self.spark, members.text_ids, *append_tasks)
        return key_lookups

    def upsert_laptops(self, laptops: DataFrame, label: str = "") -> DataFrame:
        """Upsert laptops by id and return them as stored. Any constraint violation fails the whole batch."""
        return self.laptops.upsert(laptops, label, self.check_laptops)

    def check_laptops(self, laptops: DataFrame, per: Sequence[str] = ()) -> None:
        """Raise on nulls, foreign key violations or duplicate ids, scoping uniqueness to any `per` batch columns."""
        parents = {
            dimension.id: table.read() for dimension, table in self.dimensions.items()
        }
        enforce_constraints(
            laptops.select(*per, *schemas.LAPTOP.names), [*per, "laptop_id"], parents
        )
