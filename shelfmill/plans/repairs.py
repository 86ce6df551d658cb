"""Unit conversion and imputation before cleaning, so fewer listings are dropped or stored with zero-filled measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.functions import units
from shelfmill.functions.logic import holds
from shelfmill.operators.imputation import impute_group_mode
from shelfmill.plans.cleaning import DEFAULT_BOUNDS, Bounds
from shelfmill.sources.tables import read_listings


def with_standard_units(listings: DataFrame) -> DataFrame:
    """Convert RAM and weight to standard units and notation, e.g. '8192MB' to '8GB' and '1,4kg' to '1.40kg'.

    Values that cleaning can already parse, and values that can't be converted, are left unchanged.
    """
    ram, weight = F.col("ram"), F.col("weight")
    converted = {
        "ram": F.when(units.ram_gb(ram).isNull(), units.normalise_ram(ram)),
        "weight": F.when(
            units.weight_kg(weight).isNull(), units.normalise_weight(weight)
        ),
    }
    return listings.withColumns(
        {name: F.coalesce(expr, name) for name, expr in converted.items()}
    )


def with_usual_measures(
    listings: DataFrame, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Impute missing RAM and weight with the mode for the product, falling back to the mode for the type.

    Modes are computed from in-bounds listings only. The `filled` column records what was imputed and its source.
    """
    plausible = listings.filter(bounds.is_plausible())
    return impute_group_mode(
        listings, plausible, ["ram", "weight"], groups=["product", "type_name"]
    )


def repair_units(
    spark: SparkSession, data_dir: str, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return the listings whose RAM or weight was converted to standard units, flagging those that pass cleaning."""
    listings = read_listings(spark, data_dir).withColumns(
        {"raw_ram": F.col("ram"), "raw_weight": F.col("weight")}
    )
    repaired = with_standard_units(listings).filter(
        "ram != raw_ram OR weight != raw_weight"
    )
    is_plausible = holds(bounds.is_plausible()).alias("is_rescued")
    return repaired.select(
        "row_no", "laptop_id", "raw_ram", "ram", "raw_weight", "weight", is_plausible
    )


def impute_missing_measures(
    spark: SparkSession, data_dir: str, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Return all listings, with missing RAM and weight imputed from similar listings instead of set to zero."""
    return with_usual_measures(read_listings(spark, data_dir), bounds)
