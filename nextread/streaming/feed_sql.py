"""DuckDB reference queries for the feed streams' output after all input is processed."""

from nextread.plans.events_sql import FULL_LOG_CTE
from nextread.plans.ingest_sql import EVENT_STORE_SQL, IS_VALID_FEED_ROW_EXPR
from nextread.plans.lists_sql import LOG_SERVABLE_CANDIDATES_SQL

STREAM_VALIDATE_FEED_SQL = f"""
WITH deliveries AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS day, count(*) AS delivered,
           count(*) FILTER (NOT {IS_VALID_FEED_ROW_EXPR}) AS invalid
    FROM feed_events GROUP BY ALL
),
arrivals AS (
    SELECT first_received::DATE AS day, first_received > event_time + INTERVAL 24 HOURS AS is_late
    FROM ({EVENT_STORE_SQL})
)
SELECT day, delivered, invalid, count(is_late) AS accepted, count(*) FILTER (is_late) AS late,
       delivered - invalid - accepted AS repeated
FROM deliveries LEFT JOIN arrivals USING (day) GROUP BY day, delivered, invalid
"""

STREAM_INDICATOR_COUNTS_SQL = f"""
SELECT event_time::DATE AS day, event, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items
FROM ({EVENT_STORE_SQL}) GROUP BY ALL
"""

STREAM_HOT_ITEMS_SQL = f"""
SELECT item_id, count(*) FILTER (days >= 120) AS oldest,
       count(*) FILTER (days >= 60 AND days < 120) AS middle, count(*) FILTER (days < 60) AS newest,
       newest - 2 * middle + oldest AS hot_score
FROM (
    SELECT item_id, (epoch_us(TIMESTAMP '2024-01-01') - epoch_us(event_time)) // 86400000000 AS days
    FROM ({EVENT_STORE_SQL}) WHERE event = 'read-big' AND event_time <= TIMESTAMP '2024-01-01'
)
WHERE days < 180 GROUP BY item_id
"""

STREAM_RECENT_HISTORY_SQL = f"""
SELECT user_id, event, list(item_id ORDER BY event_time DESC, item_id)[:100] AS targets,
       max(event_time) AS last_time
FROM ({EVENT_STORE_SQL}) GROUP BY ALL
"""

STREAM_RETIRE_READ_ITEMS_SQL = f"""
{FULL_LOG_CTE},
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM feed_events
        WHERE entity_id = user_id::VARCHAR AND target_entity_id = item_id::VARCHAR
          AND entity_type = 'user' AND target_entity_type = 'item'
          AND event IN ('read-big', 'read-small', 'like', 'dislike')
    ) AS is_retired
    FROM ({LOG_SERVABLE_CANDIDATES_SQL})
)
SELECT user_id,
       coalesce(list(m.item_id ORDER BY score DESC, m.item_id) FILTER (NOT is_retired), [])[:20]
           AS item_id,
       count(*) FILTER (is_retired) AS retired
FROM marked m GROUP BY user_id
"""

STREAM_SLIDING_HOT_ITEMS_SQL = f"""
WITH timely AS (
    SELECT item_id, event_time::DATE AS happened FROM ({EVENT_STORE_SQL})
    WHERE event = 'read-big' AND first_received <= event_time + INTERVAL 24 HOURS
),
days AS (
    SELECT item_id, happened + age::INTEGER AS day,
           count(*) FILTER (age // 60 = 2) AS oldest, count(*) FILTER (age // 60 = 1) AS middle,
           count(*) FILTER (age // 60 = 0) AS newest
    FROM timely, range(181) AS ages(age) GROUP BY ALL
)
SELECT *, newest - 2 * middle + oldest AS hot_score FROM days
WHERE day <= (SELECT make_timestamp(epoch_us(max(received_at)))::DATE FROM feed_events)
QUALIFY [oldest, middle, newest]
        IS DISTINCT FROM lag([oldest, middle, newest]) OVER (PARTITION BY item_id ORDER BY day)
"""
