"""DuckDB reference queries for the serving jobs."""

from shelfmill.plans.ingest_sql import EXPORTED_LISTINGS
from shelfmill.plans.loads_sql import build_latest_listings_query
from shelfmill.plans.prices_sql import STORED_DETAIL
from shelfmill.plans.transform_sql import transformed

RANKED_FROM_EXPORT = f"""
WITH accepted AS (SELECT * FROM ({transformed(f"({EXPORTED_LISTINGS})")}) WHERE COLUMNS(*) IS NOT NULL)
SELECT *, rank() OVER (PARTITION BY company ORDER BY price DESC) AS price_rank FROM ({build_latest_listings_query("accepted")})
"""

PRICE_EXTREMES = f"""
SELECT *, rank() OVER (PARTITION BY company ORDER BY price DESC) AS price_rank,
       avg(price) OVER (PARTITION BY company) AS avg_price_by_company,
       avg(price) OVER (PARTITION BY type_name) AS avg_price_by_type
FROM ({STORED_DETAIL})
QUALIFY price_rank = 1 OR price = min(price) OVER (PARTITION BY company)
"""
