"""Expected results of the topic jobs in DuckDB SQL, enumerating every subset of each question's tags."""

from shelfmill.plans.expressions_sql import to_utc

WITH_QUESTIONS = """
WITH RECURSIVE latest AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), mentions AS (
    SELECT * EXCLUDE (tags), unnest(list_distinct(tags)) AS tag FROM latest WHERE post_type = 'question'
), total AS (SELECT count(DISTINCT post_id) AS n_all FROM mentions)
"""

_WITH_PAIRS = f"""{WITH_QUESTIONS}, uses AS (SELECT tag, count(*) AS n FROM mentions GROUP BY tag), pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, min(ua.n) AS n_a, min(ub.n) AS n_b
    FROM mentions a JOIN mentions b ON a.post_id = b.post_id AND a.tag < b.tag
    JOIN uses ua ON ua.tag = a.tag JOIN uses ub ON ub.tag = b.tag GROUP BY a.tag, b.tag
)
"""

_WITH_RULES = f"""{WITH_QUESTIONS}, subsets(post_id, tags) AS (
    SELECT post_id, [tag] FROM mentions
    UNION ALL
    SELECT post_id, list_append(tags, tag) FROM subsets JOIN mentions USING (post_id) WHERE tag > tags[-1]
), frequent AS (
    SELECT tags, count(*) AS n, n_all FROM subsets, total GROUP BY tags, n_all HAVING n >= 3 AND n * 500 >= n_all
), rules AS (
    SELECT x.tags AS x, y.tags AS y, whole.n, whole.n / whole.n_all AS support, whole.n / x.n AS confidence,
           confidence / (y.n / y.n_all) AS lift
    FROM frequent whole JOIN frequent x ON list_has_all(whole.tags, x.tags)
    JOIN frequent y ON y.tags = [tag FOR tag IN whole.tags IF NOT list_contains(x.tags, tag)]
    WHERE 2 * whole.n >= x.n
)
"""

TOPIC_RANKING = f"""{WITH_QUESTIONS}
SELECT tag, count(*) AS n_questions, sum(coalesce(view_count, 0))::BIGINT AS total_views,
       sum(coalesce(score, 0))::BIGINT AS total_score, sum(coalesce(favorite_count, 0))::BIGINT AS total_favorites,
       rank() OVER (ORDER BY n_questions DESC) AS use_rank, rank() OVER (ORDER BY total_views DESC) AS view_rank
FROM mentions GROUP BY tag
"""

FREQUENT_TAG_SETS = f"""{_WITH_RULES}
SELECT array_to_string(tags, ' ') AS tag_set, len(tags)::INT AS n_tags, n AS n_baskets, n / n_all AS support
FROM frequent
"""

ASSOCIATION_RULES = f"""{_WITH_RULES}
SELECT array_to_string(x, ' ') AS antecedent, array_to_string(y, ' ') AS consequent, n AS n_baskets,
       support, confidence, lift
FROM rules
"""

SUGGESTED_TAGS = f"""{_WITH_RULES}
SELECT post_id, tag, max(confidence) AS confidence, count(*) AS n_rules
FROM (SELECT post_id, y[1] AS tag, confidence FROM subsets JOIN rules ON x = tags AND len(y) = 1)
ANTI JOIN mentions USING (post_id, tag) GROUP BY post_id, tag
"""

TAG_PAIRS = f"{_WITH_PAIRS} SELECT pairs.*, n_both * n_all / (n_a * n_b) AS lift FROM pairs, total"

QUARTERLY_TREND = f"""{WITH_QUESTIONS},
dated AS (SELECT post_id, tag, date_trunc('quarter', {to_utc("created_at")})::DATE AS quarter_start FROM mentions),
quarters AS (SELECT quarter_start, count(DISTINCT post_id) AS n FROM dated GROUP BY quarter_start),
uses AS (SELECT tag, quarter_start, count(*) AS n FROM dated GROUP BY tag, quarter_start)
SELECT uses.tag, uses.quarter_start, uses.n AS n_questions, uses.n / quarters.n AS share,
       coalesce(earlier_uses.n, 0) / earlier.n AS previous_share,
       rank() OVER (PARTITION BY uses.quarter_start ORDER BY uses.n DESC) AS use_rank
FROM uses JOIN quarters ON quarters.quarter_start = uses.quarter_start
LEFT JOIN quarters earlier ON earlier.quarter_start = uses.quarter_start - INTERVAL 3 MONTH
LEFT JOIN uses earlier_uses ON earlier_uses.tag = uses.tag AND earlier_uses.quarter_start = earlier.quarter_start
"""

ANSWER_ACTIVITY = f"""{WITH_QUESTIONS}, answers AS (
    SELECT parent_id AS post_id, count(*) AS n, min(epoch_us(created_at)) AS first_answer
    FROM latest WHERE post_type = 'answer' GROUP BY parent_id
)
SELECT tag, count(*) AS n_questions, count(n) AS n_answered, coalesce(sum(n), 0)::BIGINT AS n_answers,
       median(greatest(first_answer - epoch_us(created_at), 0)) FILTER (n > 0) / 1e6 AS median_wait_seconds
FROM mentions LEFT JOIN answers USING (post_id) GROUP BY tag
"""

TOPIC_GROUPS = f"""{_WITH_PAIRS}, links AS (
    SELECT unnest([tag_a, tag_b]) AS member, unnest([tag_b, tag_a]) AS other
    FROM pairs WHERE n_both >= 3 AND 10 * n_both >= n_a + n_b - n_both
), reach(tag, member) AS (
    SELECT tag, tag FROM uses UNION SELECT tag, other FROM reach JOIN links USING (member)
), topics AS (
    SELECT reach.tag, first(member ORDER BY n DESC, member) AS topic, count(*) AS n_tags
    FROM reach JOIN uses ON uses.tag = member GROUP BY reach.tag
)
SELECT * FROM topics JOIN (
    SELECT topic, count(DISTINCT post_id) AS n_questions FROM topics JOIN mentions USING (tag) GROUP BY topic
) USING (topic)
"""

CLOSEST_TAGS = f"""{_WITH_PAIRS}
SELECT tag, related_tag, n_both, n_both / (n_a + n_b - n_both) AS overlap,
       row_number() OVER (PARTITION BY tag ORDER BY overlap DESC, related_tag)::INT AS place
FROM (SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS related_tag, * FROM pairs WHERE n_both >= 3)
QUALIFY place <= 5
"""
