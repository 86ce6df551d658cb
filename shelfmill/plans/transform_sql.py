"""Expected results of the transform jobs in DuckDB SQL."""

from shelfmill.plans.cleaning_sql import build_cleaning_query
from shelfmill.plans.expressions_sql import edit_distance, round_half_up

_CPU_SPEED_PATTERN = r"\d+\.?\d*[[:space:]]*[gG][hH][zZ]"

CPU_PARTS = rf"""
regexp_extract(cpu, '\w+') AS cpu_brand,
regexp_replace(cpu, '^[^[:space:]]+[[:space:]]+|[[:space:]]+{_CPU_SPEED_PATTERN}', '', 'g') AS cpu_model,
regexp_extract(cpu, '{_CPU_SPEED_PATTERN}') AS cpu_speed
"""


def transformed(listings: str) -> str:
    """Build a query that cleans and transforms raw listings from a table or parenthesised subquery."""
    return rf"""
    SELECT row_no, laptop_id, company, product, type_name, inches, ram, memory, opsys, price_euros,
           {CPU_PARTS},
           regexp_extract(gpu, '^\w+') AS gpu_brand, regexp_replace(gpu, '^\w+[[:space:]]?', '') AS gpu_model,
           regexp_extract(screen_resolution, '[^ ]*$') AS screen_size,
           regexp_replace(trim(regexp_replace(screen_resolution, '[^ ]*$', ''), ' '), '^$', 'Unknown') AS screen_type,
           {round_half_up("replace(weight, 'kg', '')")} AS weight_kg
    FROM ({build_cleaning_query(listings)})
    """


TRANSFORMED_FEED = transformed("laptop_feed")
ACCEPTED_FEED = f"SELECT * FROM ({TRANSFORMED_FEED}) WHERE COLUMNS(*) IS NOT NULL"

FUNNEL = f"""
WITH accepted AS ({ACCEPTED_FEED}), distances AS (
    SELECT f.company, min({edit_distance("f.company", "v.company")}) AS distance
    FROM (SELECT DISTINCT company FROM laptop_feed) f, valid_companies v GROUP BY f.company
)
SELECT CASE WHEN row_no IN (SELECT max(row_no) FROM accepted GROUP BY laptop_id) THEN 'loaded'
            WHEN row_no IN (SELECT row_no FROM accepted) THEN 'superseded'
            WHEN row_no IN (SELECT row_no FROM ({TRANSFORMED_FEED})) THEN 'incomplete' ELSE 'outlier' END AS outcome,
       CASE WHEN company IS NULL THEN 'missing' WHEN distance = 0 THEN 'valid'
            WHEN distance <= 50 THEN 'corrected' ELSE 'unmatched' END AS company_status,
       count(*) AS n_rows, count(DISTINCT product) AS n_products
FROM laptop_feed LEFT JOIN distances USING (company) GROUP BY outcome, company_status
"""

PARSED_UNITS = """
SELECT row_no, ram_gb, weight_kg, ram_gb || 'GB' AS ram_text, weight_kg || 'kg' AS weight_text
FROM (
    SELECT row_no, trim(replace(ram, 'GB', ''), ' ') AS r, trim(replace(weight, 'kg', ''), ' ') AS w,
           CASE WHEN regexp_full_match(r, '[0-9]{1,9}') THEN r::INT END AS ram_gb,
           CASE WHEN regexp_full_match(w, '[0-9]{1,6}([.][0-9]+)?') THEN w::DECIMAL(18, 2)::DOUBLE END AS weight_kg
    FROM laptop_feed
)
"""


def build_drives_query(relation: str) -> str:
    """Build a query that unnests the memory column of a table or parenthesised subquery into one row per drive."""
    return f"""
    SELECT * EXCLUDE (drive, found),
           (nullif(found.amount, '')::DECIMAL(15, 6) * if(found.unit = 'TB', 1000, 1))::DOUBLE AS size_gb,
           nullif(found.kind, '') AS kind
    FROM (
        SELECT *, regexp_extract(trim(drive, ' '), '(?s)^([0-9]{{1,9}}(?:[.][0-9]{{1,6}})?) ?(GB|TB) +(.+)$',
                                 ['amount', 'unit', 'kind']) AS found
        FROM (
            SELECT *, unnest(string_split(memory, '+')) AS drive,
                   generate_subscripts(string_split(memory, '+'), 1)::INT AS drive_no
            FROM {relation}
        )
    )
    """


LISTED_DRIVES = build_drives_query(
    "(SELECT row_no, laptop_id, memory FROM laptop_feed)"
)
