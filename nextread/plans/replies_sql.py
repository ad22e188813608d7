"""DuckDB reference queries for the jobs that parse logged recommender responses."""

from nextread.plans.candidates_sql import FLAGGED_PAIRS_SQL

USABLE_REPLIES_SQL = """
WITH documents AS (
    SELECT DISTINCT response_id, user_id, served_at, if(json_valid(body), body, 'null') AS body
    FROM rec_responses
),
results AS (
    SELECT response_id, user_id, served_at, json_extract(body, '$.result[*]') AS entries
    FROM documents WHERE json_type(body, '$.result') = 'ARRAY'
)
SELECT response_id, user_id, served_at,
       list_transform(entries[:250], lambda e: try_cast(e ->> '$.item' AS BIGINT)) AS items,
       list_transform(entries[:250], lambda e: try_cast(e ->> '$.score' AS DOUBLE)) AS scores
FROM results
WHERE len(entries) = len(list_filter(entries, lambda e:
    regexp_full_match(e ->> '$.item', '[0-9]{1,18}')
    AND json_type(e, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND isfinite(try_cast(e ->> '$.score' AS DOUBLE))))
"""

PARSE_RESPONSES_SQL = f"""
SELECT response_id, unnest(range(len(items))) AS position, user_id, unnest(items) AS item_id,
       unnest(scores) AS score
FROM ({USABLE_REPLIES_SQL})
"""

LATEST_REPLIES_SQL = f"""
SELECT * FROM ({USABLE_REPLIES_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY response_id DESC) = 1
"""

RESPONSE_CANDIDATES_SQL = f"""
WITH pairs AS (
    SELECT * FROM ({PARSE_RESPONSES_SQL}) SEMI JOIN ({LATEST_REPLIES_SQL}) USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY position) = 1
)
SELECT user_id, item_id, cohort, score AS score_cco,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, position) AS rank_cco
FROM ({FLAGGED_PAIRS_SQL}) WHERE is_fresh AND is_unseen
"""

EXPLODE_SCORED_LISTS_SQL = r"""
WITH lists AS (
    SELECT user_id, list_transform(string_split(item_ids, ','), lambda x: trim(x, ' ')) AS items,
           list_transform(string_split(scores, ','), lambda x: trim(x, ' ')) AS numbers
    FROM scored_lists
),
tokens AS (
    SELECT user_id, unnest(items) AS item, unnest(numbers) AS number FROM lists
    WHERE len(items) = len(numbers)
      AND list_bool_and(list_transform(items, lambda x: regexp_full_match(x, '[0-9]{1,18}')))
      AND list_bool_and(list_transform(numbers, lambda x:
          regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)))
)
SELECT user_id, item::BIGINT AS item_id, max(number::DOUBLE) AS score FROM tokens GROUP BY ALL
"""
