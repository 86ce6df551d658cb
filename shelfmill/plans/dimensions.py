"""Build, extend and deduplicate dimension tables independently of a full load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.functions.logic import first_matching_label
from shelfmill.operators.dimensions import Dimension, DimensionMembers, distinct_texts
from shelfmill.operators.joins import Lookup
from shelfmill.operators.ordering import SortedRows
from shelfmill.plans.cleaning import DEFAULT_BOUNDS, Bounds
from shelfmill.plans.reports import write_report
from shelfmill.plans.star import CPU, DIMENSIONS, GPU, SCREEN, Star, StarStore
from shelfmill.runtime import run_concurrently, new_staging_path, materialize
from shelfmill.sources.csv_files import export_csv
from shelfmill.sources.tables import read_listings, read_table
from shelfmill.sources.versioned import publish

CONFIGURATION = ("product", "cpu", "gpu", "screen_resolution", "memory")


def build_dimension_members(listings: DataFrame) -> DataFrame:
    """Return the members of all three dimensions, numbered per dimension (id) and within their first attribute."""
    distinct_values = distinct_texts(listings, DIMENSIONS).rows
    members = distinct_values.groupBy(
        "source", F.col("parts")[0].alias("group"), "parts"
    ).agg(F.sum("n_rows").alias("n_rows"))
    numbered = (
        SortedRows.of(members, ["source", "group", "parts"])
        .with_number("id", by=["source"])
        .with_number("number_in_group", by=["source", "group"])
    )
    return numbered.rows.drop("group")


def write_dimensions(listings: DataFrame, output: str) -> DataFrame:
    """Write each dimension as a separate table and a timestamped CSV export, and return the members of all three."""
    members = materialize(build_dimension_members(listings))

    def write_dimension(dimension: Dimension) -> None:
        table = dimension.unstack(members).select(DIMENSIONS[dimension].names)
        export_csv(
            publish(table, f"{output}/{dimension.name}"),
            f"{output}/exports",
            dimension.name,
        )

    run_concurrently(
        listings.sparkSession,
        *(partial(write_dimension, dimension) for dimension in DIMENSIONS),
    )
    return members.select(
        first_matching_label(
            {"cpu": CPU.owns_row(), "gpu": GPU.owns_row(), "screen": SCREEN.owns_row()}
        ).alias("dimension"),
        F.col("id").alias("member_id"),
        *(
            F.get("parts", index).alias(f"part_{index + 1}")
            for index in range(len(CPU.parts))
        ),
        "number_in_group",
        "n_rows",
    )


def number_builds(listings: DataFrame) -> DataFrame:
    """Assign consecutive numbers to distinct product configurations, both globally and within each product."""
    configurations = listings.groupBy(*CONFIGURATION).agg(F.count("*").alias("n_rows"))
    numbered = (
        SortedRows.of(
            configurations, [F.asc_nulls_last(name) for name in CONFIGURATION]
        )
        .with_number("configuration_id")
        .with_number("number_in_product", by=["product"])
    )
    return numbered.rows.select(
        "configuration_id", *CONFIGURATION, "number_in_product", "n_rows"
    )


def deduplicate_dimensions(star: Star, output: str) -> Star:
    """Write `star` to `output`, keeping each member's lowest id and remapping the laptops' foreign keys to it.

    Retired ids are reported with their replacements for downstream consumers that still reference them.
    """

    def report_retired_ids(dimension: Dimension) -> Lookup:
        stored = dimension.with_first_id(star.dimensions[dimension])
        id_mapping = Lookup.of(
            stored.filter(F.col(dimension.id) != F.col("first_id")).select(
                dimension.id, "first_id"
            )
        )
        write_report(id_mapping.rows, output, f"retired_{dimension.id}s")
        return id_mapping

    spark = star.laptops.sparkSession
    laptops = star.laptops
    dimensions = {}
    id_mappings = run_concurrently(
        spark,
        *(partial(report_retired_ids, dimension) for dimension in star.dimensions),
    )
    for (dimension, members), id_mapping in zip(star.dimensions.items(), id_mappings):
        dimensions[dimension] = id_mapping.join(members, [dimension.id], "left_anti")
        remapped = id_mapping.join(laptops, [dimension.id]).withColumn(
            dimension.id, F.coalesce("first_id", dimension.id)
        )
        laptops = remapped.select(laptops.columns)

    store = StarStore(spark, output)
    store.create(Star(laptops, dimensions))
    return store.read()


def build_dimensions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Build the CPU, GPU and screen dimensions from the listings that pass the bounds checks."""
    valid_listings = read_listings(spark, data_dir).filter(bounds.is_plausible())
    return write_dimensions(
        valid_listings, output or new_staging_path(spark, "dimensions")
    )


def extend_cpu_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extend the CPU dimension with new CPUs from the feed, assigning new ids and preserving existing ones."""
    stored = read_table(spark, data_dir, "stored_cpus")
    new_cpus = DimensionMembers(
        {CPU: stored}, distinct_texts(read_listings(spark, data_dir), [CPU])
    ).new_rows(CPU)
    extended = stored.withColumn("is_new", F.lit(False)).unionByName(
        new_cpus.withColumn("is_new", F.lit(True))
    )
    return publish(
        extended, f"{output or new_staging_path(spark, 'dimensions')}/{CPU.name}"
    )


def number_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to product configurations, a dimension whose cardinality grows with the data."""
    return number_builds(read_listings(spark, data_dir))


def merge_duplicate_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the stored star schema with deduplicated dimensions, and return its laptop table."""
    return deduplicate_dimensions(
        Star.read(spark, data_dir), output or new_staging_path(spark, "star")
    ).laptops
