"""DuckDB reference queries for the repair jobs."""

from shelfmill.plans.cleaning_sql import IS_PLAUSIBLE, with_parsed_measures


def _convert_to_standard_unit(column: str, factors: str) -> str:
    """Build SQL converting `column` to the standard unit; `factors` holds WHEN clauses mapping units to multipliers."""
    pattern = "^ *([0-9]{1,9}(?:[.,][0-9]{1,2})?) *([A-Za-z]*) *$"
    amount, unit = (
        f"regexp_extract({column}, '{pattern}', {group})" for group in (1, 2)
    )
    return f"TRY_CAST(replace({amount}, ',', '.') AS DECIMAL(20, 2)) * CASE lower({unit}) {factors} END"


_GIGABYTES = _convert_to_standard_unit(
    "ram", "WHEN '' THEN 1 WHEN 'gb' THEN 1 WHEN 'mb' THEN 0.0009765625"
)
_KILOGRAMS = _convert_to_standard_unit(
    "weight",
    "WHEN '' THEN 1 WHEN 'kg' THEN 1 WHEN 'g' THEN 0.001 WHEN 'lb' THEN 0.45359237 WHEN 'lbs' THEN 0.45359237",
)

_STANDARDIZED_UNITS = f"""(
    SELECT row_no, laptop_id, inches, price_euros, m.ram AS raw_ram, m.weight AS raw_weight,
           if(ram_gb IS NULL AND gigabytes % 1 = 0, gigabytes::BIGINT || 'GB', m.ram) AS ram,
           if(weight_kg IS NULL AND kilograms IS NOT NULL, round(kilograms, 2) || 'kg', m.weight) AS weight
    FROM (SELECT *, {_GIGABYTES} AS gigabytes, {_KILOGRAMS} AS kilograms FROM ({with_parsed_measures("laptop_feed")})) m
)"""

REPAIRED_UNITS = f"""
SELECT row_no, laptop_id, raw_ram, ram, raw_weight, weight, ({IS_PLAUSIBLE}) IS TRUE AS is_rescued
FROM ({with_parsed_measures(_STANDARDIZED_UNITS)}) WHERE ram <> raw_ram OR weight <> raw_weight
"""


def _mode_join(measure: str, group_key: str) -> str:
    return f"""
    LEFT JOIN (
        SELECT {group_key}, {measure} AS {measure}_of_{group_key} FROM peers WHERE {measure} IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY {group_key} ORDER BY count(*) DESC, {measure}) = 1
    ) USING ({group_key})
    """


def _imputation_source(measure: str) -> str:
    return f"""
    CASE WHEN f.{measure} IS NOT NULL THEN NULL WHEN {measure}_of_product IS NOT NULL THEN '{measure}:product'
         WHEN {measure}_of_type_name IS NOT NULL THEN '{measure}:type_name' END
    """


IMPUTED_LISTINGS = f"""
WITH peers AS (FROM ({with_parsed_measures("laptop_feed")}) WHERE {IS_PLAUSIBLE})
SELECT f.* EXCLUDE (listed_at) REPLACE (
           coalesce(ram, ram_of_product, ram_of_type_name) AS ram,
           coalesce(weight, weight_of_product, weight_of_type_name) AS weight
       ),
       concat_ws(',', {_imputation_source("ram")}, {_imputation_source("weight")}) AS filled
FROM laptop_feed f
{_mode_join("ram", "product")} {_mode_join("ram", "type_name")} {_mode_join("weight", "product")} {_mode_join("weight", "type_name")}
"""
