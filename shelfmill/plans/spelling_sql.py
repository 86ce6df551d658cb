"""DuckDB reference queries for the spelling jobs, using brute-force pairwise comparison."""

from shelfmill.plans.expressions_sql import edit_distance

COMPANY_STATUS = """
SELECT row_no, laptop_id, company,
       CASE WHEN company IS NULL THEN 'missing'
            WHEN company IN (SELECT company FROM valid_companies) THEN 'valid' ELSE 'invalid' END AS status
FROM laptop_feed
"""

COMPANY_CORRECTIONS = f"""
SELECT company, n_rows, min(name) AS nearest_company, distance::INT AS distance, count(*)::INT AS n_nearest,
       distance <= 50 AS applied
FROM (
    SELECT f.company, n_rows, v.company AS name, {edit_distance("f.company", "v.company")} AS distance
    FROM (SELECT company, count(*) AS n_rows FROM laptop_feed WHERE company IS NOT NULL GROUP BY company) f,
         valid_companies v
    QUALIFY distance = min(distance) OVER (PARTITION BY f.company)
)
WHERE distance > 0 GROUP BY company, n_rows, distance
"""

_FOLDED = "translate(trim(company, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded"

COMPANIES_BY_SIMILARITY = f"""
WITH best AS (
    SELECT f.company, v.company AS name,
           100 * (1 - {edit_distance("f.folded", "v.folded")} / greatest(length(f.folded), length(v.folded), 1))
               AS score
    FROM (SELECT DISTINCT company, {_FOLDED} FROM laptop_feed WHERE company IS NOT NULL) f,
         (SELECT *, {_FOLDED} FROM valid_companies) v
    QUALIFY row_number() OVER (PARTITION BY f.company ORDER BY score DESC, list_pos) = 1
)
SELECT row_no, company, CASE WHEN score >= 50 THEN name ELSE company END AS corrected_company, score
FROM laptop_feed LEFT JOIN best USING (company)
"""

THRESHOLD_SWEEP = f"""
SELECT min_score::INT AS min_score, count(DISTINCT company) FILTER (score >= min_score) AS n_spellings_corrected,
       count(*) FILTER (score >= min_score) AS n_rows_corrected, count(*) FILTER (score < min_score) AS n_rows_left
FROM (FROM ({COMPANIES_BY_SIMILARITY}) ANTI JOIN valid_companies USING (company) WHERE company IS NOT NULL),
     range(0, 101, 10) AS thresholds(min_score)
GROUP BY min_score
"""

CORRECTED_COMPANY_COUNTS = f"""
WITH corrected AS (
    SELECT f.company AS spelling, applied IS TRUE AS was_misspelt, c.n_rows AS n_alike,
           if(applied, nearest_company, f.company) AS maker
    FROM laptop_feed f LEFT JOIN ({COMPANY_CORRECTIONS}) c USING (company) WHERE f.company IS NOT NULL
)
SELECT maker AS company, maker IN (SELECT company FROM valid_companies) AS is_valid, count(*) AS n_rows,
       count(*) FILTER (was_misspelt) AS n_corrected, count(DISTINCT spelling) FILTER (was_misspelt) AS n_misspellings,
       first(spelling ORDER BY n_alike DESC, spelling) FILTER (was_misspelt) AS commonest_misspelling
FROM corrected GROUP BY maker
"""


def _distinct_products(table: str) -> str:
    """Build SQL for distinct products. Their ASCII-only `rough` forms give a cheap lower bound on edit distance."""
    return f"""
    SELECT product, count(*) AS n_rows, regexp_replace(product, '[^ -~]', '?', 'g') AS rough
    FROM {table} WHERE product IS NOT NULL GROUP BY product
    """


def _pairs_within_distance(left: str, right: str, max_distance: int) -> str:
    return f"""
    WITH near AS MATERIALIZED (
        SELECT a.product, b.product AS other
        FROM (SELECT *, length(rough) + unnest(range({-max_distance}, {max_distance + 1})) AS n FROM {left}) a
        JOIN {right} b ON a.n = length(b.rough)
        WHERE levenshtein(a.rough, b.rough) <= {max_distance}
    )
    SELECT *, {edit_distance("product", "other")}::INT AS distance FROM near WHERE distance <= {max_distance}
    """


CATALOGUE_MATCHES = f"""
WITH catalogue AS ({_distinct_products("stored_laptops")}),
     missing AS (SELECT * FROM ({_distinct_products("laptop_feed")}) ANTI JOIN catalogue USING (product))
SELECT product, n_rows, other AS matched_product, distance
FROM missing LEFT JOIN ({_pairs_within_distance("missing", "catalogue", 2)}) USING (product)
QUALIFY row_number() OVER (PARTITION BY product ORDER BY distance, other) = 1
"""

SPELLING_GROUPS = f"""
WITH RECURSIVE spellings AS ({_distinct_products("laptop_feed")}),
     links AS MATERIALIZED ({_pairs_within_distance("spellings", "spellings", 1)}),
     reach(product, member) AS (
         SELECT product, product FROM spellings
         UNION
         SELECT reach.product, other FROM reach JOIN links ON links.product = reach.member
     )
SELECT own.product, own.n_rows, first(member ORDER BY fellow.n_rows DESC, member) AS canonical_product,
       count(*) AS n_spellings
FROM spellings own JOIN reach ON reach.product = own.product JOIN spellings fellow ON fellow.product = member
GROUP BY own.product, own.n_rows
"""
