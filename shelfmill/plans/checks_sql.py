"""DuckDB reference queries for the data quality checks."""

from shelfmill import schemas

_DESCRIPTION = ", ".join(schemas.DESCRIPTION.names)
_REFERENCED_TABLES = {
    "cpu_id": "stored_cpus",
    "gpu_id": "stored_gpus",
    "screen_id": "stored_screens",
}

KEY_VIOLATIONS = f"""
SELECT laptop_id, CASE WHEN laptop_id IS NULL THEN 'missing' ELSE 'repeated' END AS problem, count(*) AS n_rows,
       count(DISTINCT ({_DESCRIPTION}, price_euros)) AS n_versions,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM laptop_feed GROUP BY laptop_id HAVING laptop_id IS NULL OR count(*) > 1
"""

MISSING_VALUES = " UNION ".join(f"""
    SELECT change_id, '{field.name}' AS column_name, laptop_id,
           CASE WHEN {field.name} IS NULL THEN 'missing' ELSE 'not_finite' END AS problem
    FROM laptop_changes
    WHERE {f"isfinite({field.name}) IS NOT TRUE" if field.dataType == schemas.DOUBLE else f"{field.name} IS NULL"}
    """ for field in schemas.LAPTOP)

ORPHANED_KEYS = " UNION ALL ".join(f"""
    SELECT '{key}' AS column_name, {key} AS missing_id, count(DISTINCT change_id) AS n_changes,
           count(DISTINCT laptop_id) AS n_laptops, min(change_id) AS first_change_id
    FROM laptop_changes ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
    """ for key, parent in _REFERENCED_TABLES.items())

_SAME_DESCRIPTION = " AND ".join(
    f"f.{name} IS NOT DISTINCT FROM i.{name}" for name in schemas.DESCRIPTION.names
)

STOCK_RECONCILIATION = f"""
SELECT i.row_no, i.laptop_id, count(f.row_no) AS n_same_id,
       count(*) FILTER ({_SAME_DESCRIPTION} AND f.price_euros >= i.price AND f.price_euros < i.price + 1) AS n_equal,
       CASE WHEN n_equal > 0 THEN 'same' WHEN n_same_id > 0 THEN 'altered' ELSE 'absent' END AS status
FROM inventory i LEFT JOIN laptop_feed f ON f.laptop_id = i.laptop_id
GROUP BY i.row_no, i.laptop_id
"""

DIMENSION_HEALTH = " UNION ALL ".join(f"""
    SELECT '{key}' AS foreign_key, count(*) AS n_members,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({key}) FROM {parent})) AS n_duplicates,
           count(*) FILTER ({key} NOT IN (SELECT {key} FROM stored_laptops)) AS n_unused,
           (SELECT count(*) FROM stored_laptops ANTI JOIN {parent} USING ({key})) AS n_orphaned_laptops
    FROM {parent} HAVING n_members + n_orphaned_laptops > 0
    """ for key, parent in _REFERENCED_TABLES.items())
