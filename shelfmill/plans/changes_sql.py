"""DuckDB reference queries for applying the pending changes."""

from shelfmill import schemas
from shelfmill.plans.expressions_sql import round_half_up

_ACCEPTED_CHANGES = f"""
SELECT * REPLACE ({round_half_up("inches")} AS inches, {round_half_up("weight_kg")} AS weight_kg, {round_half_up("price")} AS price)
FROM (SELECT DISTINCT * FROM laptop_changes WHERE COLUMNS(*) IS NOT NULL)
SEMI JOIN stored_cpus USING (cpu_id) SEMI JOIN stored_gpus USING (gpu_id) SEMI JOIN stored_screens USING (screen_id)
WHERE isfinite(inches) AND isfinite(weight_kg) AND isfinite(price)
"""

_LATEST_CHANGES = f"""
SELECT *, count(*) OVER (PARTITION BY laptop_id) AS n_changes FROM ({_ACCEPTED_CHANGES})
QUALIFY row_number() OVER (PARTITION BY laptop_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

LAPTOPS_WITH_LAST_CHANGE = f"""
WITH winners AS ({_LATEST_CHANGES})
SELECT * EXCLUDE (change_id, changed_at, n_changes), change_id AS last_change_id FROM winners
UNION ALL
SELECT *, NULL FROM stored_laptops ANTI JOIN winners USING (laptop_id)
"""

MERGED_LAPTOPS = f"SELECT * EXCLUDE (last_change_id) FROM ({LAPTOPS_WITH_LAST_CHANGE})"

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN w.{name} <> s.{name} THEN '{name}' END" for name in schemas.LAPTOP.names
)

CHANGE_PREVIEW = f"""
SELECT w.laptop_id, change_id, n_changes,
       CASE WHEN s.laptop_id IS NULL THEN 'inserted' WHEN concat({_CHANGED_COLUMNS}) = '' THEN 'unchanged' ELSE 'changed' END
           AS outcome,
       concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns, s.price AS old_price, w.price AS new_price
FROM ({_LATEST_CHANGES}) w LEFT JOIN stored_laptops s ON s.laptop_id = w.laptop_id
"""

PRICE_HISTORY = f"""
WITH prices AS (
    SELECT laptop_id, price, changed_at AS valid_from, change_id FROM ({_ACCEPTED_CHANGES})
    QUALIFY change_id = max(change_id) OVER (PARTITION BY laptop_id, changed_at)
    UNION ALL
    SELECT laptop_id, price, NULL, NULL FROM stored_laptops
), starts AS (
    SELECT *, lag(price) OVER (PARTITION BY laptop_id ORDER BY valid_from NULLS FIRST) AS previous_price FROM prices
    QUALIFY previous_price IS DISTINCT FROM price
)
SELECT laptop_id, price, valid_from,
       lead(valid_from) OVER (PARTITION BY laptop_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       change_id, previous_price
FROM starts
"""
