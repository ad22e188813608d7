"""DuckDB reference queries for the response streams' output after all input is processed."""

from nextread.plans.features_sql import USER_FEATURES_SQL
from nextread.plans.ingest_sql import EVENT_STORE_SQL
from nextread.plans.ranking_sql import CANDIDATE_SCORES_SQL
from nextread.plans.replies_sql import LATEST_REPLIES_SQL, PARSE_RESPONSES_SQL

STREAM_SERVED_LISTS_SQL = f"""
SELECT user_id, response_id, items AS item_id FROM ({LATEST_REPLIES_SQL})
"""

STREAM_RERANK_RESPONSES_SQL = f"""
WITH pairs AS (
    SELECT response_id, user_id, item_id, NULL AS score_main, NULL AS rank_main,
           max(score) AS score_extra, row_number() OVER (
               PARTITION BY response_id ORDER BY max(score) DESC, item_id
           ) AS rank_extra
    FROM ({PARSE_RESPONSES_SQL})
    SEMI JOIN item_meta USING (item_id) ANTI JOIN impressions USING (user_id, item_id)
    GROUP BY response_id, user_id, item_id
),
candidates AS (
    SELECT * FROM pairs JOIN ({USER_FEATURES_SQL}) USING (user_id) JOIN item_meta USING (item_id)
)
SELECT response_id, user_id, list(s.item_id ORDER BY pred DESC, s.item_id)[:20] AS item_id
FROM ({CANDIDATE_SCORES_SQL}) s GROUP BY ALL
"""

STREAM_SERVED_HITS_SQL = f"""
WITH served AS (
    SELECT response_id, user_id, item_id, served_at, min(position) AS position
    FROM ({PARSE_RESPONSES_SQL}) JOIN rec_responses USING (response_id, user_id) GROUP BY ALL
)
SELECT response_id, item_id, user_id, position, count(*) AS hits, min(event_time) AS first_hit
FROM served JOIN ({EVENT_STORE_SQL}) USING (user_id, item_id)
WHERE event IN ('read-big', 'read-small', 'like')
  AND epoch_us(event_time) >= epoch_us(served_at)
  AND epoch_us(event_time - INTERVAL 7 DAYS) < epoch_us(served_at)
GROUP BY ALL
"""
