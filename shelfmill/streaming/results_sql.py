"""DuckDB reference queries that compute the streaming jobs' final results from their full input.

Jobs that produce the same result as a batch job share its SQL in `shelfmill.plans`.
"""

from shelfmill.plans.changes_sql import MERGED_LAPTOPS
from shelfmill.plans.expressions_sql import nan_to_null, to_utc
from shelfmill.plans.ingest_sql import VALIDATED_LINES
from shelfmill.plans.topics_sql import WITH_QUESTIONS

LINES_PER_FILE = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (verdict = 'accepted') AS n_accepted,
       count(*) FILTER (verdict NOT IN ('accepted', 'header')) AS n_rejected,
       max(TRY_CAST(f[13] AS DOUBLE)) FILTER (verdict = 'accepted') AS max_price
FROM ({VALIDATED_LINES}) GROUP BY file_name
"""

DAILY_QUALITY = f"""
SELECT {to_utc("listed_at")}::DATE AS listed_on, count(*) AS n_rows,
       count(*) FILTER (list_pos IS NULL) AS n_invalid_company,
       count(*) FILTER ({nan_to_null("price_euros")} IS NULL) AS n_missing_price,
       count(*) FILTER ({nan_to_null("price_euros")} NOT BETWEEN 50 AND 150000) AS n_price_outliers,
       avg(price_euros) FILTER (price_euros BETWEEN 50 AND 150000) AS avg_price
FROM laptop_feed LEFT JOIN valid_companies USING (company) GROUP BY listed_on
"""

COMPANY_PRICES = f"""
SELECT company, count(*) AS n_laptops, avg(price) AS avg_price FROM ({MERGED_LAPTOPS}) GROUP BY company
"""

MONTHLY_TAG_POPULARITY = f"""{WITH_QUESTIONS}
SELECT tag, date_trunc('month', {to_utc("created_at")})::DATE AS month_start, count(*) AS n_questions,
       sum(coalesce(view_count, 0))::BIGINT AS total_views
FROM mentions GROUP BY tag, month_start
"""
