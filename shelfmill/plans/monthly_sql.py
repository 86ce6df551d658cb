"""DuckDB SQL reference query for the monthly load record. It recomputes the table state after every batch."""

from shelfmill.plans.expressions_sql import round_half_up, to_utc
from shelfmill.plans.transform_sql import ACCEPTED_FEED

LOAD_RECORD = f"""
WITH dated AS (SELECT row_no, coalesce(strftime({to_utc("listed_at")}, '%Y-%m'), 'none') AS batch FROM laptop_feed),
accepted AS (
    SELECT row_no, batch, laptop_id, {round_half_up("price_euros")} AS price,
           min(batch) OVER (PARTITION BY laptop_id) AS first_batch
    FROM ({ACCEPTED_FEED}) JOIN dated USING (row_no)
), batches AS (
    SELECT dated.batch, count(*) AS n_read, count(laptop_id) AS n_accepted,
           count(DISTINCT laptop_id) FILTER (first_batch = dated.batch) AS n_inserted,
           count(DISTINCT laptop_id) FILTER (first_batch < dated.batch) AS n_updated
    FROM dated LEFT JOIN accepted USING (row_no) GROUP BY dated.batch
), stores AS (
    SELECT batches.batch, price FROM batches JOIN accepted ON accepted.batch <= batches.batch
    QUALIFY row_number() OVER (PARTITION BY batches.batch, laptop_id ORDER BY accepted.batch DESC, row_no DESC) = 1
)
SELECT batches.*, count(price) AS n_stored, avg(price) AS avg_price FROM batches LEFT JOIN stores USING (batch)
GROUP BY ALL
"""
