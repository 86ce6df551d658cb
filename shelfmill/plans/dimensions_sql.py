"""DuckDB reference queries for the dimension jobs."""

from shelfmill.plans.transform_sql import CPU_PARTS, TRANSFORMED_FEED

DIMENSION_MEMBERS = f"""
WITH transformed AS ({TRANSFORMED_FEED}), members(dimension, part_1, part_2, part_3) AS (
    SELECT 'cpu', cpu_brand, cpu_model, cpu_speed FROM transformed
    UNION ALL SELECT 'gpu', gpu_brand, gpu_model, NULL FROM transformed
    UNION ALL SELECT 'screen', screen_type, screen_size, NULL FROM transformed
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY part_1, part_2, part_3) AS member_id,
       part_1, part_2, part_3,
       row_number() OVER (PARTITION BY dimension, part_1 ORDER BY part_2, part_3) AS number_in_group, count(*) AS n_rows
FROM members WHERE part_1 IS NOT NULL GROUP BY dimension, part_1, part_2, part_3
"""

EXTENDED_CPUS = f"""
SELECT *, false AS is_new FROM stored_cpus
UNION ALL
SELECT (SELECT coalesce(max(cpu_id), 0) FROM stored_cpus)
           + row_number() OVER (ORDER BY cpu_brand, cpu_model, cpu_speed), *, true
FROM (
    SELECT {CPU_PARTS} FROM laptop_feed WHERE cpu IS NOT NULL
    EXCEPT SELECT cpu_brand, cpu_model, cpu_speed FROM stored_cpus
)
"""

NUMBERED_CONFIGURATIONS = """
SELECT row_number() OVER (ORDER BY product, cpu, gpu, screen_resolution, memory) AS configuration_id,
       product, cpu, gpu, screen_resolution, memory,
       row_number() OVER (PARTITION BY product ORDER BY cpu, gpu, screen_resolution, memory) AS number_in_product,
       count(*) AS n_rows
FROM laptop_feed GROUP BY product, cpu, gpu, screen_resolution, memory
"""

REMAPPED_LAPTOPS = """
SELECT laptop_id, c.first_id AS cpu_id, g.first_id AS gpu_id, s.first_id AS screen_id,
       l.* EXCLUDE (laptop_id, cpu_id, gpu_id, screen_id)
FROM stored_laptops l
JOIN (SELECT *, min(cpu_id) OVER (PARTITION BY cpu_brand, cpu_model, cpu_speed) AS first_id FROM stored_cpus) c
    ON c.cpu_id = l.cpu_id
JOIN (SELECT *, min(gpu_id) OVER (PARTITION BY gpu_brand, gpu_model) AS first_id FROM stored_gpus) g
    ON g.gpu_id = l.gpu_id
JOIN (SELECT *, min(screen_id) OVER (PARTITION BY screen_size, screen_type) AS first_id FROM stored_screens) s
    ON s.screen_id = l.screen_id
"""
