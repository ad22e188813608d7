"""DuckDB SQL reference queries for each store's final state, computed over the full log."""

from nextread.plans.factors_sql import PAIR_CONFIDENCE_SQL
from nextread.plans.features_sql import USER_FEATURES_SQL
from nextread.plans.lists_sql import RETRIEVER_TOP_LISTS_SQL, LOG_TOP_LISTS_SQL

_IS_OLD_EXPR = "10 * seq <= 9 * (SELECT max(seq) FROM impressions)"

UPSERT_USER_FEATURES_SQL = f"""
WITH actions AS (
    SELECT user_id, CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated'
                         ELSE 'inserted' END AS action
    FROM (SELECT user_id, {_IS_OLD_EXPR} AS is_old FROM impressions) GROUP BY user_id
)
SELECT * FROM actions JOIN ({USER_FEATURES_SQL}) USING (user_id)
"""

UPSERT_CONFIDENCE_MATRIX_SQL = PAIR_CONFIDENCE_SQL

UPSERT_COOCCURRENCE_COUNTS_SQL = """
WITH histories AS (
    SELECT user_id, item_id FROM impressions WHERE timespent >= 3 AND coalesce(reaction, 0) = 0
    GROUP BY user_id, item_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max(seq) DESC) <= 512
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS users
FROM histories a JOIN histories b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL
"""

UPSERT_TOP_LISTS_SQL = f"""
WITH earlier AS (WITH log AS (SELECT * FROM impressions WHERE {_IS_OLD_EXPR}) {LOG_TOP_LISTS_SQL})
SELECT user_id, later.item_id,
       CASE WHEN later.item_id IS NULL THEN 'deleted'
            WHEN later.item_id <> earlier.item_id THEN 'updated' ELSE 'kept' END AS action
FROM earlier LEFT JOIN ({RETRIEVER_TOP_LISTS_SQL}) later USING (user_id)
"""
