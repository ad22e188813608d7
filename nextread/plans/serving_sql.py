"""DuckDB SQL reference query for recommendations from the event feed."""

from nextread.plans.cooccurrence_sql import (
    build_correlators_sql,
    build_recommendations_sql,
)
from nextread.plans.ingest_sql import EVENT_STORE_SQL
from nextread.streaming.feed_sql import STREAM_HOT_ITEMS_SQL

_POSTED_EVENTS_SQL = "SELECT * FROM posted"

RECOMMEND_FROM_EVENT_FEED_SQL = f"""
WITH store AS (SELECT epoch_us(event_time) AS seq, * FROM ({EVENT_STORE_SQL})),
posted AS (
    SELECT seq, event AS indicator, user_id, item_id AS target_id FROM store
    UNION ALL
    SELECT seq, 'author', user_id, source_id FROM store JOIN item_meta USING (item_id)
    WHERE event = 'read-big' AND source_id IS NOT NULL
),
askers AS (SELECT DISTINCT user_id FROM target_users)
SELECT * FROM ({build_recommendations_sql(build_correlators_sql(_POSTED_EVENTS_SQL), STREAM_HOT_ITEMS_SQL, _POSTED_EVENTS_SQL)})
"""
