"""DuckDB SQL reference queries for the load jobs."""

from shelfmill.plans.expressions_sql import round_half_up
from shelfmill.plans.ingest_sql import CSV_LISTINGS
from shelfmill.plans.prices_sql import DETAIL_COLUMNS, STORED_DETAIL
from shelfmill.plans.transform_sql import ACCEPTED_FEED, transformed


def build_latest_listings_query(accepted: str) -> str:
    return f"""
    SELECT {DETAIL_COLUMNS} FROM (
        SELECT * REPLACE ({round_half_up("inches")} AS inches), {round_half_up("price_euros")} AS price FROM {accepted}
        QUALIFY row_no = max(row_no) OVER (PARTITION BY laptop_id)
    )
    """


def _surrogate_key_join(key: str, cols: str) -> str:
    return f"(SELECT DISTINCT {cols}, dense_rank() OVER (ORDER BY {cols}) AS {key} FROM accepted) USING ({cols})"


LAPTOPS_FROM_FEED = build_latest_listings_query(f"({ACCEPTED_FEED})")

LAPTOPS_FROM_CSV = f"""
WITH accepted AS (SELECT * FROM ({transformed(f"({CSV_LISTINGS})")}) WHERE COLUMNS(*) IS NOT NULL)
SELECT laptop_id, cpu_id, gpu_id, screen_id, laptops.* EXCLUDE (laptop_id)
FROM ({build_latest_listings_query("accepted")}) laptops
JOIN {_surrogate_key_join("cpu_id", "cpu_brand, cpu_model, cpu_speed")}
JOIN {_surrogate_key_join("gpu_id", "gpu_brand, gpu_model")}
JOIN {_surrogate_key_join("screen_id", "screen_type, screen_size")}
"""

STORE_AFTER_FEED = f"""
WITH loaded AS ({LAPTOPS_FROM_FEED})
SELECT *, if(laptop_id IN (SELECT laptop_id FROM stored_laptops), 'updated', 'inserted') AS outcome FROM loaded
UNION ALL
SELECT *, 'kept' FROM ({STORED_DETAIL}) ANTI JOIN loaded USING (laptop_id)
"""

COMPANY_SUMMARY = f"""
SELECT company, count(*) OVER maker AS n_laptops, avg(price) OVER maker AS avg_price,
       min(price) OVER maker AS min_price, price AS max_price, laptop_id AS flagship_id,
       product, type_name, cpu_model, gpu_model, screen_size
FROM ({LAPTOPS_FROM_FEED})
WINDOW maker AS (PARTITION BY company)
QUALIFY row_number() OVER (PARTITION BY company ORDER BY price DESC, laptop_id) = 1
"""
