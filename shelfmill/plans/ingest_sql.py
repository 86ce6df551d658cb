"""DuckDB reference queries for the CSV jobs."""

from shelfmill.plans.expressions_sql import nan_to_null

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

VALIDATED_LINES = f"""
WITH decoded AS (
    SELECT row_no, file_name, line_no,
           coalesce(array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(raw_line), '..')], ''), '')
               AS line_text
    FROM csv_lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{12}}') THEN [
               CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
           ] END AS f
    FROM decoded
)
SELECT *, CASE WHEN line_no = 1 THEN 'header'
               WHEN f IS NULL THEN 'shape'
               WHEN NOT regexp_full_match(f[1], '[0-9]{{0,18}}') THEN 'laptop_id'
               WHEN NOT regexp_full_match(f[5], '(-?[0-9]+([.][0-9]+)?)?') THEN 'inches'
               WHEN NOT regexp_full_match(f[13], '(-?[0-9]+([.][0-9]+)?)?') THEN 'price_euros'
               ELSE 'accepted' END AS verdict
FROM split
"""

CSV_LISTINGS = f"""
SELECT row_no, f[1]::BIGINT AS laptop_id, f[2] AS company, f[3] AS product, f[4] AS type_name, f[5]::DOUBLE AS inches,
       f[6] AS screen_resolution, f[7] AS cpu, f[8] AS ram, f[9] AS memory, f[10] AS gpu, f[11] AS opsys,
       f[12] AS weight, f[13]::DOUBLE AS price_euros
FROM (SELECT row_no, [nullif(field, '') FOR field IN f] AS f FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted')
"""

REJECTED_LINES = f"""
SELECT row_no, file_name, line_no, line_text, verdict AS reason
FROM ({VALIDATED_LINES}) WHERE verdict NOT IN ('header', 'accepted')
"""

INFERRED_TYPES = f"""
SELECT file_name, field_no::INT AS field_no, max(field) FILTER (line_no = 1) AS column_name,
       count(field) FILTER (line_no <> 1) AS n_values,
       CASE WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}')) FILTER (line_no <> 1) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')) FILTER (line_no <> 1) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (
    SELECT file_name, line_no, unnest(range(1, 14)) AS field_no, unnest([nullif(field, '') FOR field IN f]) AS field
    FROM ({VALIDATED_LINES}) WHERE f IS NOT NULL
)
GROUP BY file_name, field_no HAVING bool_or(line_no <> 1)
"""

EXPORTED_LISTINGS = f"""
SELECT row_no, laptop_id, nullif(company, '') AS company, nullif(product, '') AS product,
       nullif(type_name, '') AS type_name, {nan_to_null("inches")} AS inches,
       nullif(screen_resolution, '') AS screen_resolution, nullif(cpu, '') AS cpu, nullif(ram, '') AS ram,
       nullif(memory, '') AS memory, nullif(gpu, '') AS gpu, nullif(opsys, '') AS opsys, nullif(weight, '') AS weight,
       {nan_to_null("price_euros")} AS price_euros
FROM laptop_feed
"""
