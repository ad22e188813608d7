"""DuckDB reference queries for the event jobs.

Queries named ``LOG_*_SQL`` read from a ``log`` relation that the enclosing query must define.
"""

from nextread.plans.splits_sql import HISTORY_SQL

FULL_LOG_CTE = "WITH log AS (SELECT * FROM impressions)"

_LOG_NAMED_EVENTS_SQL = """
SELECT seq, user_id, item_id, source_id,
       CASE WHEN reaction = -1 THEN 'dislike' WHEN reaction = 1 THEN 'like'
            WHEN timespent = 0 THEN 'non_act' WHEN timespent < 3 THEN 'read-small'
            ELSE 'read-big' END AS event
FROM log JOIN item_meta USING (item_id)
WHERE coalesce(reaction, 0) IN (-1, 0, 1)
"""

LOG_INDICATOR_EVENTS_SQL = f"""
SELECT seq, event AS indicator, user_id, item_id AS target_id FROM ({_LOG_NAMED_EVENTS_SQL})
UNION ALL
SELECT seq, 'author', user_id, source_id FROM ({_LOG_NAMED_EVENTS_SQL})
WHERE event = 'read-big' AND source_id IS NOT NULL
"""


def build_latest_targets_sql(events: str) -> str:
    """Build a query for each user's 512 latest distinct targets per indicator in ``events``."""
    return f"""
SELECT user_id, indicator, target_id, max(seq) AS last_seq
FROM ({events})
GROUP BY user_id, indicator, target_id
QUALIFY row_number() OVER (PARTITION BY user_id, indicator ORDER BY last_seq DESC, target_id) <= 512
"""


def build_recent_history_sql(events: str) -> str:
    """Build a query for the targets of each user's 100 latest events per indicator."""
    return f"""
SELECT user_id, indicator, list(target_id ORDER BY seq DESC, target_id)[:100] AS targets,
       max(seq) AS last_seq
FROM ({events}) GROUP BY ALL
"""


def build_hot_items_sql(as_of_table: str) -> str:
    """Build a query for the trending articles in ``log`` as of the maximum ``seq`` in ``as_of_table``."""
    return f"""
SELECT *, row_number() OVER (ORDER BY hot_score DESC, item_id) AS rank
FROM (
    SELECT item_id, count(*) FILTER (days >= 120) AS oldest,
           count(*) FILTER (days >= 60 AND days < 120) AS middle,
           count(*) FILTER (days < 60) AS newest, newest - 2 * middle + oldest AS hot_score
    FROM (
        SELECT item_id, ((SELECT max(seq) FROM {as_of_table}) - seq) // 864000 AS days
        FROM ({_LOG_NAMED_EVENTS_SQL}) WHERE event = 'read-big'
    )
    WHERE days < 180 GROUP BY item_id
)
"""


LOG_HOT_ITEMS_SQL = build_hot_items_sql("impressions")

LOG_ENVELOPES_SQL = f"""
SELECT seq, user_id::VARCHAR AS entityId, item_id::VARCHAR AS targetEntityId, event,
       'user' AS entityType, 'item' AS targetEntityType
FROM ({_LOG_NAMED_EVENTS_SQL})
"""

EXPORT_EVENTS_SQL = f"""
WITH log AS ({HISTORY_SQL})
SELECT TIMESTAMP '2024-01-01' - to_milliseconds(100 * ((SELECT max(seq) FROM impressions) - seq))
           AS eventTime,
       * EXCLUDE (seq)
FROM ({LOG_ENVELOPES_SQL})
"""

INDICATOR_EVENTS_SQL = f"{FULL_LOG_CTE} {LOG_INDICATOR_EVENTS_SQL}"
CAP_INDICATOR_EVENTS_SQL = (
    f"{FULL_LOG_CTE} {build_latest_targets_sql(LOG_INDICATOR_EVENTS_SQL)}"
)
RECENT_HISTORY_SQL = (
    f"{FULL_LOG_CTE} {build_recent_history_sql(LOG_INDICATOR_EVENTS_SQL)}"
)
HOT_ITEMS_SQL = f"{FULL_LOG_CTE} {LOG_HOT_ITEMS_SQL}"
