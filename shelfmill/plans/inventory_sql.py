"""Brute-force DuckDB reference queries for the inventory lookups, comparing every request with every laptop."""

_LAPTOPS_IN_PRICE_ORDER = """
SELECT * EXCLUDE (row_no, first_row_no), row_number() OVER (ORDER BY price, first_row_no) AS price_position
FROM (
    SELECT *, count(*) OVER laptop AS n_versions, min(row_no) OVER laptop AS first_row_no
    FROM inventory WINDOW laptop AS (PARTITION BY laptop_id) QUALIFY row_no = max(row_no) OVER laptop
)
"""

_WITH_TABLES = f"""
WITH laptops AS ({_LAPTOPS_IN_PRICE_ORDER}), requests AS (SELECT DISTINCT * FROM lookup_requests),
     prices AS (SELECT DISTINCT price FROM inventory),
     spendable AS (SELECT price FROM prices UNION SELECT a.price + b.price FROM prices a, prices b)
"""

PRICE_ORDER = f"{_WITH_TABLES} SELECT * FROM laptops"

LAPTOPS_BY_ID = f"""{_WITH_TABLES}
SELECT request_id, l.laptop_id IS NOT NULL AS found, r.laptop_id, l.* EXCLUDE (laptop_id, n_versions, price_position)
FROM requests r LEFT JOIN laptops l ON l.laptop_id = r.laptop_id WHERE kind = 'id'
"""

LAPTOPS_BY_PRICE = f"""{_WITH_TABLES}
SELECT request_id, amount, count(price) AS n_laptops, arg_min(l.laptop_id, price_position) AS laptop_id
FROM requests LEFT JOIN laptops l ON price = amount WHERE kind = 'price' GROUP BY request_id, amount
"""

SPENDABLE_AMOUNTS = f"""{_WITH_TABLES}
SELECT request_id, amount, (amount IN (FROM spendable)) IS TRUE AS possible FROM requests WHERE kind = 'promotion'
"""

PAIRS_PER_AMOUNT = f"""{_WITH_TABLES}, pairs AS (
    SELECT a.price + b.price AS amount, count(*) AS n_pairs,
           arg_min(a.laptop_id, a.price_position) AS low_id, min(a.price) AS low_price,
           arg_max(b.laptop_id, b.price_position) AS high_id, max(b.price) AS high_price
    FROM laptops a JOIN laptops b ON a.price_position < b.price_position GROUP BY amount
)
SELECT request_id, amount, coalesce(n_pairs, 0) AS n_pairs, low_id, low_price, high_id, high_price
FROM requests LEFT JOIN pairs USING (amount) WHERE kind = 'promotion'
"""

NEXT_HIGHER_PRICED = f"""{_WITH_TABLES}
SELECT request_id, amount, arg_min(l.laptop_id, price_position) AS laptop_id, min(price) AS price
FROM requests LEFT JOIN laptops l ON price > amount WHERE kind = 'above' GROUP BY request_id, amount
"""

UPGRADES = f"""{_WITH_TABLES}
SELECT a.laptop_id, a.price, arg_min(b.laptop_id, b.price_position) AS next_id, min(b.price) AS next_price
FROM laptops a LEFT JOIN laptops b ON b.company = a.company AND b.type_name = a.type_name AND b.price > a.price
GROUP BY a.laptop_id, a.price
"""

RANGE_ENDS = f"""{_WITH_TABLES}
SELECT request_id,
       arg_min(l.laptop_id, price_position) FILTER (price >= min_price) AS first_id,
       min(price) FILTER (price >= min_price) AS first_price,
       arg_max(l.laptop_id, price_position) FILTER (price <= max_price) AS last_id,
       max(price) FILTER (price <= max_price) AS last_price,
       count(*) FILTER (price BETWEEN min_price AND max_price) > 0 AS in_range
FROM requests LEFT JOIN laptops l ON true WHERE kind = 'range' GROUP BY request_id
"""

RANGE_SUMMARY = f"""{_WITH_TABLES}
SELECT request_id, count(price) AS n_laptops, count(DISTINCT company) AS n_companies, min(price) AS lowest_price,
       max(price) AS highest_price, avg(price) AS avg_price
FROM requests LEFT JOIN laptops ON price BETWEEN min_price AND max_price WHERE kind = 'range' GROUP BY request_id
"""

LAPTOPS_WITHIN_BUDGETS = f"""{_WITH_TABLES}
SELECT budget_id, laptop_id, company, product, price
FROM budgets JOIN laptops ON price BETWEEN coalesce(min_price, price) AND coalesce(max_price, price)
"""

ANSWERS = f"""
WITH answers AS (
    SELECT request_id, laptop_id AS first_id FROM ({LAPTOPS_BY_ID}) WHERE found
    UNION ALL BY NAME SELECT request_id, laptop_id AS first_id FROM ({LAPTOPS_BY_PRICE})
    UNION ALL BY NAME SELECT request_id, laptop_id AS first_id FROM ({NEXT_HIGHER_PRICED})
    UNION ALL BY NAME SELECT request_id, first_id, last_id FROM ({RANGE_ENDS})
    UNION ALL BY NAME SELECT request_id, possible FROM ({SPENDABLE_AMOUNTS})
)
SELECT request_id, kind, coalesce(possible, coalesce(first_id, last_id) IS NOT NULL) AS found, first_id, last_id
FROM (SELECT DISTINCT request_id, kind FROM lookup_requests) LEFT JOIN answers USING (request_id)
"""
