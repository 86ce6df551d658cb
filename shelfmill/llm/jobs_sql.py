"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""


def _build_shingles_sql(table: str, key: str, words_expr: str) -> str:
    """Build a query for the distinct five-word shingles of `words_expr` per `key`. Shorter texts form one shingle."""
    lead_exprs = ", ".join(f"lead(word, {offset}) OVER in_order" for offset in range(5))
    return f"""
    SELECT DISTINCT {key}, concat_ws(' ', {lead_exprs}) AS shingle
    FROM (SELECT {key}, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
          FROM (SELECT {key}, {words_expr} AS words FROM {table}))
    WINDOW in_order AS (PARTITION BY {key} ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)"""


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW copies AS (PARTITION BY normalised)
"""

_WHITESPACE_WORDS_SQL = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED ({_build_shingles_sql("documents", "doc_id", _WHITESPACE_WORDS_SQL)}
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_ALPHANUMERIC_WORDS_SQL = r"regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS ({_build_shingles_sql("(SELECT DISTINCT item_id, text FROM benchmark)", "item_id, text", _ALPHANUMERIC_WORDS_SQL)}
), shingles AS ({_build_shingles_sql("documents", "doc_id", _ALPHANUMERIC_WORDS_SQL)}
)
SELECT doc_id, item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM shingles JOIN (SELECT *, count(*) OVER (PARTITION BY item_id, text) AS n_shingles FROM items) USING (shingle)
GROUP BY doc_id, item_id, text, n_shingles
HAVING 100 * count(*) >= 75 * n_shingles
"""
