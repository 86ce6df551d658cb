"""DuckDB SQL reference queries for the price analyses."""

from shelfmill.plans.transform_sql import build_drives_query

DETAIL_COLUMNS = """
laptop_id, company, product, type_name, ram, memory, inches, opsys, weight_kg, price,
cpu_brand, cpu_model, cpu_speed, gpu_brand, gpu_model, screen_size, screen_type
"""

STORED_DETAIL = f"""
SELECT {DETAIL_COLUMNS} FROM stored_laptops
JOIN stored_cpus USING (cpu_id) JOIN stored_gpus USING (gpu_id) JOIN stored_screens USING (screen_id)
"""

AVERAGE_BY_COMPANY = """
SELECT company, avg(price) AS avg_price_by_company FROM stored_laptops GROUP BY company ORDER BY 2 DESC
"""

AVERAGE_BY_TYPE = """
SELECT type_name, avg(price) AS avg_price_by_type FROM stored_laptops GROUP BY type_name ORDER BY 2 DESC
"""

TEN_MOST_EXPENSIVE = f"""
SELECT row_number() OVER (ORDER BY price DESC, laptop_id)::INT AS place, * FROM ({STORED_DETAIL}) QUALIFY place <= 10
"""

TEN_CHEAPEST = f"""
SELECT row_number() OVER (ORDER BY price, laptop_id)::INT AS place, * FROM ({STORED_DETAIL}) QUALIFY place <= 10
"""

RANKED_IN_COMPANY = f"""
SELECT *, rank() OVER (PARTITION BY company ORDER BY price DESC) AS price_rank FROM ({STORED_DETAIL})
"""

TEN_MOST_EXPENSIVE_PER_COMPANY = f"""
SELECT *, row_number() OVER (PARTITION BY company ORDER BY price DESC, laptop_id)::INT AS place
FROM ({RANKED_IN_COMPANY}) QUALIFY place <= 10
"""

TEN_CHEAPEST_PER_COMPANY = f"""
SELECT *, rank() OVER (PARTITION BY company ORDER BY price) AS price_rank,
       row_number() OVER (PARTITION BY company ORDER BY price, laptop_id)::INT AS place
FROM ({STORED_DETAIL}) QUALIFY place <= 10
"""

FLAGSHIPS = f"""
SELECT row_number() OVER (ORDER BY price DESC, laptop_id)::INT AS place, * EXCLUDE (price_rank)
FROM ({RANKED_IN_COMPANY}) WHERE price_rank = 1 QUALIFY place <= 15
"""

TYPE_MIX = """
SELECT company, type_name, count(*) AS n_laptops, count(*) FILTER (price_rank = 1) AS n_flagships,
       count(*) FILTER (price_rank <= (n_in_company + 9) // 10) AS n_top_tenth, avg(price) AS avg_price,
       min(type_mean) AS type_avg_price
FROM (
    SELECT *, rank() OVER (PARTITION BY company ORDER BY price DESC) AS price_rank,
           count(*) OVER (PARTITION BY company) AS n_in_company, avg(price) OVER (PARTITION BY type_name) AS type_mean
    FROM stored_laptops
)
GROUP BY company, type_name
"""

COMPONENT_PRICES = """
SELECT cpu_brand, cpu_speed, gpu_brand, count(*) AS n_laptops, avg(price) AS avg_price, median(price) AS median_price
FROM stored_laptops JOIN stored_cpus USING (cpu_id) JOIN stored_gpus USING (gpu_id)
GROUP BY cpu_brand, cpu_speed, gpu_brand
"""

PRICES_BY_STORAGE = f"""
SELECT storage, count(*) AS n_laptops, avg(capacity_gb) AS avg_capacity_gb, avg(price) AS avg_price
FROM (
    SELECT price, coalesce(sum(size_gb), 0) AS capacity_gb,
           array_to_string(list_sort(list(DISTINCT coalesce(kind, 'Unknown'))), ' + ') AS storage
    FROM ({build_drives_query("stored_laptops")}) GROUP BY laptop_id, price
)
GROUP BY storage
"""
