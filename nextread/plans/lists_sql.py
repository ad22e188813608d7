"""DuckDB reference queries for the recommendation list jobs."""

from nextread.plans.events_sql import HOT_ITEMS_SQL, FULL_LOG_CTE

# The enclosing query must define a ``log`` relation.
LOG_SERVABLE_CANDIDATES_SQL = """
SELECT user_id, item_id, max(score) AS score
FROM main_candidates
SEMI JOIN target_users USING (user_id) SEMI JOIN fresh_items USING (item_id)
ANTI JOIN log USING (user_id, item_id)
WHERE isfinite(score) GROUP BY ALL
"""

LOG_TOP_LISTS_SQL = f"""
SELECT user_id, list(c.item_id ORDER BY score DESC, c.item_id)[:20] AS item_id,
       list(score ORDER BY score DESC)[:20] AS scores
FROM ({LOG_SERVABLE_CANDIDATES_SQL}) c GROUP BY user_id
"""

RETRIEVER_TOP_LISTS_SQL = f"{FULL_LOG_CTE} {LOG_TOP_LISTS_SQL}"

HOT_BACKFILLED_LISTS_SQL = f"""
WITH users AS (
    SELECT user_id, coalesce(item_id, []) AS own, coalesce(seen, []) AS seen,
           (SELECT coalesce(list(item_id ORDER BY rank), [])
            FROM ({HOT_ITEMS_SQL}) SEMI JOIN fresh_items USING (item_id)) AS hot
    FROM (SELECT DISTINCT user_id FROM target_users)
    LEFT JOIN ({RETRIEVER_TOP_LISTS_SQL}) USING (user_id)
    LEFT JOIN (SELECT user_id, list(item_id) AS seen FROM impressions GROUP BY ALL) USING (user_id)
)
SELECT user_id, item_id, len(item_id) - len(own) AS backfilled
FROM (
    SELECT *, (own || list_filter(hot, lambda i: NOT list_contains(own || seen, i)))[:20] AS item_id
    FROM users
)
"""
