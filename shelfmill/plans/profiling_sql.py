"""DuckDB SQL reference queries for the exact profiling jobs."""

from shelfmill import schemas
from shelfmill.plans.cleaning_sql import CLEANED_FEED

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (missing), 0)::BIGINT AS n_missing, count(*) FILTER (NOT missing) AS n_distinct,
           count(*) FILTER (n > 1) AS n_repeated_values, count(*) FILTER (n > 1) > 0 AS has_duplicates
    FROM (
        SELECT count(*) AS n, {name} IS NULL OR (typeof({name}) = 'DOUBLE' AND {name}::VARCHAR LIKE '%nan') AS missing
        FROM laptop_feed GROUP BY {name}
    )
    """ for name in schemas.LISTING.names)

NUMBER_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_values, avg({name}) AS mean_value,
           stddev_samp({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value
    FROM laptop_feed WHERE isfinite({name})
    """ for name in ("inches", "price_euros"))

CATEGORY_COUNTS = """
SELECT column_name, category, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place
FROM (
    SELECT unnest(['company', 'opsys', 'product']) AS column_name, unnest([company, opsys, product]) AS category
    FROM laptop_feed
)
WHERE category IS NOT NULL
GROUP BY column_name, category
QUALIFY column_name <> 'company' OR place <= 30
"""

CONFIGURATIONS_PER_PRODUCT = """
SELECT product, count(*) AS n_rows, count(DISTINCT laptop_id) AS n_laptops, count(DISTINCT cpu) AS n_cpus,
       count(DISTINCT (screen_resolution, cpu, ram, memory, gpu, opsys)) AS n_configurations,
       max(n_alike) AS largest_configuration
FROM (
    SELECT *, count(*) OVER (PARTITION BY product, screen_resolution, cpu, ram, memory, gpu, opsys) AS n_alike
    FROM laptop_feed WHERE product IS NOT NULL
)
GROUP BY product HAVING count(*) > 1
"""

PRODUCT_EXAMPLES = f"""
SELECT *, row_number() OVER (PARTITION BY product ORDER BY row_no)::INT AS place
FROM (
    SELECT * EXCLUDE (listed_at), count(*) OVER (PARTITION BY product) AS n_listings
    FROM laptop_feed WHERE product IS NOT NULL AND row_no IN (SELECT row_no FROM ({CLEANED_FEED}))
)
QUALIFY place <= 5 AND dense_rank() OVER (ORDER BY n_listings DESC, product) <= 4
"""

GPU_BRAND_COUNTS = """
SELECT regexp_extract(gpu, '^[A-Za-z0-9_]*') AS gpu_brand, count(*) AS n_rows, count(DISTINCT gpu) AS n_texts
FROM laptop_feed WHERE gpu IS NOT NULL GROUP BY gpu_brand
"""

ROWS_AFTER_OFFSET = """
SELECT * EXCLUDE (listed_at) FROM laptop_feed
QUALIFY row_number() OVER (ORDER BY row_no) > (SELECT count(*) FROM inventory)
"""

COMPONENT_MATCHES = """
SELECT row_no, laptop_id, screen_resolution, cpu, contains(screen_resolution, 'Full HD') IS TRUE AS has_full_hd,
       contains(cpu, 'Marvok') IS TRUE AS has_marvok, contains(cpu, 'Zelqor') IS TRUE AS has_zelqor
FROM laptop_feed WHERE has_full_hd OR has_marvok OR has_zelqor
"""
