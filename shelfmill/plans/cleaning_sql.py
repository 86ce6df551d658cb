"""DuckDB reference queries for the cleaning jobs."""

from shelfmill.plans.expressions_sql import edit_distance, round_half_up, nan_to_null

_TEXT_COLUMNS = (
    "company",
    "product",
    "type_name",
    "screen_resolution",
    "cpu",
    "memory",
    "gpu",
    "opsys",
)

IS_PLAUSIBLE = """
inches <= 20 AND weight_kg <= 8 AND ram_gb <= 128 AND ram_gb % 4 = 0 AND price_euros BETWEEN 50 AND 150000
AND NOT isnan(inches) AND NOT isnan(price_euros)
"""


def with_parsed_measures(listings: str) -> str:
    """Build a query adding ram_gb and weight_kg, required by `IS_PLAUSIBLE`, to a raw table or parenthesized query."""
    return f"""
    SELECT *, trim(replace(coalesce(ram, '0'), 'GB', ''), ' ') AS ram_digits,
           trim(replace(coalesce(weight, '0'), 'kg', ''), ' ') AS weight_digits,
           CASE WHEN regexp_full_match(ram_digits, '[0-9]+') THEN TRY_CAST(ram_digits AS INT) END AS ram_gb,
           CASE WHEN regexp_full_match(weight_digits, '[0-9]+([.][0-9]+)?') THEN weight_digits::DOUBLE END AS weight_kg
    FROM {listings}
    """


def build_cleaning_query(listings: str) -> str:
    """Build a query that cleans raw listings from a table or parenthesized query."""
    return f"""
    WITH measured AS ({with_parsed_measures(listings)}), nearest AS (
        SELECT f.company, v.company AS name, {edit_distance("f.company", "v.company")} AS distance
        FROM (SELECT DISTINCT company FROM measured WHERE company IS NOT NULL) f, valid_companies v
        QUALIFY row_number() OVER (PARTITION BY f.company ORDER BY distance, v.company) = 1
    )
    SELECT row_no, laptop_id, CASE WHEN distance <= 50 THEN name ELSE company END AS company, product, type_name,
           inches, screen_resolution, cpu, ram_gb || 'GB' AS ram, memory, gpu, opsys,
           coalesce(nullif(ltrim(split_part(weight_digits, '.', 1), '0'), ''), '0') || '.'
               || coalesce(nullif(rtrim(split_part(weight_digits, '.', 2), '0'), ''), '0') || 'kg' AS weight,
           price_euros
    FROM measured LEFT JOIN nearest USING (company)
    WHERE {IS_PLAUSIBLE}
    """


CLEANED_FEED = build_cleaning_query("laptop_feed")

OUTLIERS = f"""
SELECT row_no, laptop_id, inches, ram, weight, price_euros, (inches <= 20) IS NOT TRUE AS bad_inches,
       (ram_gb <= 128 AND ram_gb % 4 = 0) IS NOT TRUE AS bad_ram, (weight_kg <= 8) IS NOT TRUE AS bad_weight,
       (price_euros BETWEEN 50 AND 150000) IS NOT TRUE AS bad_price
FROM ({with_parsed_measures("laptop_feed")}) WHERE bad_inches OR bad_ram OR bad_weight OR bad_price
"""

MAINSTREAM_LISTINGS = f"""
SELECT row_no, laptop_id, company, product, inches, ram_gb, weight_kg, price_euros
FROM ({with_parsed_measures("laptop_feed")})
WHERE inches <= 17 AND weight_kg <= 8 AND ram_gb <= 128 AND ram_gb % 4 = 0 AND price_euros BETWEEN 50 AND 5000
"""

COMPLETE_LISTINGS = """
SELECT * EXCLUDE (listed_at) FROM laptop_feed
WHERE COLUMNS(* EXCLUDE (listed_at)) IS NOT NULL AND NOT isnan(inches) AND NOT isnan(price_euros)
"""

_IS_BLANK = {
    name: f"(coalesce(trim(f.{name}, ' '), '') = '')" for name in _TEXT_COLUMNS
}
_FILLED = ", ".join(
    f"if({is_blank}, 'Unknown', {name}) AS {name}"
    for name, is_blank in _IS_BLANK.items()
)
_N_BLANK = " + ".join(f"{is_blank}::INT" for is_blank in _IS_BLANK.values())

FILLED_LISTINGS = f"""
SELECT * EXCLUDE (listed_at) REPLACE ({_FILLED}, coalesce(ram, '0GB') AS ram, coalesce(weight, '0kg') AS weight),
       {_N_BLANK} + (f.ram IS NULL)::INT + (f.weight IS NULL)::INT AS n_filled
FROM laptop_feed f
"""

_SAME_CONFIGURATION = " AND ".join(
    f"suspect.{name} IS NOT DISTINCT FROM sound.{name}" for name in _TEXT_COLUMNS[1:]
)

ERROR_COPY_ORIGINALS = f"""
SELECT suspect.row_no, suspect.laptop_id, count(sound.row_no) AS n_originals, min(sound.row_no) AS original_row_no,
       first(sound.laptop_id ORDER BY sound.row_no) AS original_laptop_id
FROM (FROM laptop_feed WHERE {nan_to_null("inches")} > 20 OR {nan_to_null("price_euros")} > 150000) suspect
LEFT JOIN (FROM laptop_feed WHERE inches <= 20 AND price_euros BETWEEN 50 AND 150000) sound ON {_SAME_CONFIGURATION}
GROUP BY suspect.row_no, suspect.laptop_id
"""

TRIMMED_PRICE_BOUNDS = f"""
WITH RECURSIVE trimmed(type_name, n_prices, cents, n_passes) AS (
    SELECT type_name, count(*), list_sort(list(round({round_half_up("price_euros")} * 100))), 0
    FROM laptop_feed WHERE type_name IS NOT NULL AND isfinite(price_euros) AND price_euros > 0 GROUP BY type_name
    UNION ALL
    SELECT type_name, n_prices, [c FOR c IN cents IF abs(c - middle) <= 6 * deviation], n_passes + 1
    FROM (
        SELECT *, list_sort([abs(c - middle) FOR c IN cents])[(len(cents) + 1) // 2] AS deviation
        FROM (SELECT *, cents[(len(cents) + 1) // 2] AS middle FROM trimmed)
    )
    WHERE deviation > 0 AND greatest(middle - cents[1], cents[-1] - middle) > 6 * deviation
)
SELECT type_name, len(cents) AS n_kept, n_prices - len(cents) AS n_removed, cents[1] / 100 AS low_price,
       cents[(len(cents) + 1) // 2] / 100 AS median_price, cents[-1] / 100 AS high_price, n_passes AS n_rounds
FROM trimmed QUALIFY n_passes = max(n_passes) OVER (PARTITION BY type_name)
"""
