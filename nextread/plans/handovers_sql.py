"""DuckDB reference query for serving recommendations from a saved cross-occurrence model."""

from nextread.plans.cooccurrence_sql import (
    LOG_CORRELATORS_SQL,
    build_recommendations_sql,
)
from nextread.plans.events_sql import FULL_LOG_CTE, build_hot_items_sql

_OLDER_LOG_CTE = """
WITH log AS (SELECT * FROM impressions WHERE 10 * seq <= 9 * (SELECT max(seq) FROM impressions))
"""
_RECOMMENDATIONS_SQL = build_recommendations_sql(
    correlators=f"{_OLDER_LOG_CTE} SELECT * FROM ({LOG_CORRELATORS_SQL})",
    hot_items=f"{_OLDER_LOG_CTE} {build_hot_items_sql('log')}",
)

SERVE_SAVED_CORRELATORS_SQL = f"""
{FULL_LOG_CTE}, askers AS (SELECT DISTINCT user_id FROM target_users)
SELECT user_id, item_id, score AS score_cco,
       row_number() OVER (PARTITION BY user_id ORDER BY rank) AS rank_cco
FROM ({_RECOMMENDATIONS_SQL}) ANTI JOIN log USING (user_id, item_id) SEMI JOIN fresh_items USING (item_id)
"""
