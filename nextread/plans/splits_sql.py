"""DuckDB SQL reference queries for the split jobs."""

ENGAGED_SQL = """
SELECT seq, user_id, item_id, timespent, coalesce(reaction, 0) AS reaction
FROM impressions
WHERE timespent <> 0 OR coalesce(reaction, 0) <> 0
"""

LAST_ENGAGED_SQL = f"""
SELECT * FROM ({ENGAGED_SQL})
WHERE user_id NOT IN (SELECT user_id FROM target_users)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
"""

DRAWS_SQL = f"""
WITH pool AS (SELECT *, row_number() OVER (ORDER BY user_id) - 1 AS n FROM ({LAST_ENGAGED_SQL})),
picks AS (
    SELECT d, ('0x' || md5('42:' || d)[:8])::BIGINT % (SELECT greatest(count(*), 1) FROM pool) AS n
    FROM range(250000) AS draws(d)
)
SELECT d, user_id, item_id, seq FROM picks JOIN pool USING (n)
"""

HOLDOUT_SQL = f"SELECT user_id, item_id, seq, min(d) AS first_draw FROM ({DRAWS_SQL}) GROUP BY ALL"

HISTORY_SQL = (
    f"SELECT * FROM impressions ANTI JOIN ({HOLDOUT_SQL}) USING (user_id, item_id)"
)

SAMPLE_VALIDATION_USERS_SQL = (
    f"SELECT user_id, count(*) AS draws FROM ({DRAWS_SQL}) GROUP BY ALL"
)

_SPLIT_EXPR = """
CASE WHEN e.user_id IN (SELECT user_id FROM target_users) THEN 'test'
     WHEN h.user_id IS NULL THEN 'train'
     WHEN e.seq = h.seq THEN 'val_true'
     WHEN e.item_id <> h.item_id THEN 'val' END
"""

PREPARE_SPLITS_SQL = f"""
SELECT *, CASE WHEN split = 'val_true' THEN 1 END AS target
FROM (
    SELECT e.*, {_SPLIT_EXPR} AS split
    FROM ({ENGAGED_SQL}) e LEFT JOIN ({HOLDOUT_SQL}) h ON e.user_id = h.user_id
)
WHERE split IS NOT NULL
"""

LEAVE_LAST_OUT_SQL = f"""
SELECT h.user_id, h.seq, h.item_id, h.timespent, h.reaction,
       count(*) FILTER (e.item_id = h.item_id) AS removed_rows,
       count(*) FILTER (e.item_id <> h.item_id) AS history_rows
FROM ({LAST_ENGAGED_SQL}) h JOIN ({ENGAGED_SQL}) e ON e.user_id = h.user_id
GROUP BY ALL
"""

TABLE_SIZE_AGGS = """
count(seq) AS row_count, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
"""

VALIDATION_SIZE_REPORT_SQL = f"""
WITH e AS (SELECT *, unnest([250, 2500, 25000, 250000]) AS draws FROM ({ENGAGED_SQL})),
assigned AS (
    SELECT e.*, {_SPLIT_EXPR} AS split
    FROM e LEFT JOIN ({HOLDOUT_SQL}) h ON e.user_id = h.user_id AND h.first_draw < e.draws
),
grid AS (
    SELECT draws, unnest(['train', 'val', 'val_true', 'test']) AS split
    FROM (SELECT unnest([250, 2500, 25000, 250000]) AS draws)
)
SELECT draws, split, {TABLE_SIZE_AGGS} FROM grid LEFT JOIN assigned USING (draws, split) GROUP BY ALL
"""
