"""DuckDB reference queries for the evaluation jobs."""

from nextread.plans.candidates_sql import (
    LABELLED_SOURCES_SQL,
    LABELLED_SQL,
    USER_SPLITS_SQL,
)
from nextread.plans.ranking_sql import SCORED_TABLE_SQL
from nextread.plans.splits_sql import LAST_ENGAGED_SQL

MRR_AT_100_SQL = f"""
SELECT count(DISTINCT user_id) AS users, count(*) FILTER (target = 1 AND position <= 100) AS hits,
       sum(if(position <= 100, target / position, 0)) / users AS mrr
FROM ({LABELLED_SQL})
"""

HOLDOUT_MRR_SQL = f"""
SELECT split, count(DISTINCT user_id) AS users, sum(target)::BIGINT AS positives,
       sum(target / position) / users AS mrr
FROM ({LABELLED_SQL}) JOIN ({USER_SPLITS_SQL}) USING (user_id) GROUP BY split
"""

BINARY_NDCG_AT_100_SQL = f"""
SELECT user_id, position, if(position <= 100, 1 / log2(position + 1), 0) AS ndcg,
       avg(ndcg) OVER () AS mean_ndcg
FROM (
    SELECT user_id, max(position) FILTER (target = 1) AS position
    FROM ({LABELLED_SQL}) SEMI JOIN ({LAST_ENGAGED_SQL}) USING (user_id) GROUP BY user_id
)
"""

CANDIDATE_RECALL_SQL = f"""
WITH deep AS (SELECT *, unnest([10, 20, 50, 100, 250]) AS depth FROM ({LABELLED_SOURCES_SQL})),
held AS (
    SELECT source, depth, user_id, item_id, target FROM deep WHERE position <= depth
    UNION
    SELECT 'both', depth, user_id, item_id, target FROM deep WHERE position <= depth
),
grid AS (
    SELECT source, unnest([10, 20, 50, 100, 250]) AS depth
    FROM unnest(['main', 'extra', 'both']) AS t(source)
)
SELECT source, depth, count(item_id) AS pairs, count(DISTINCT user_id) AS users,
       count(*) FILTER (target = 1) AS hits, hits / nullif(users, 0) AS recall
FROM grid LEFT JOIN held USING (source, depth) GROUP BY source, depth
"""

NDCG_AT_20_SQL = """
WITH truth AS (
    SELECT user_id, item_id, sum(timespent) AS gain,
           row_number() OVER (PARTITION BY user_id ORDER BY sum(timespent) DESC) AS ideal_position
    FROM (
        SELECT * FROM impressions SEMI JOIN target_users USING (user_id) WHERE timespent > 0
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) <= 20
    )
    GROUP BY user_id, item_id
),
listed AS (
    SELECT user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY max(score) DESC, item_id) AS position
    FROM main_candidates
    ANTI JOIN (SELECT * FROM impressions ANTI JOIN truth USING (user_id, item_id))
        USING (user_id, item_id)
    WHERE isfinite(score) GROUP BY user_id, item_id
),
sums AS (
    SELECT user_id, sum(if(position <= 20, gain / log2(position + 1), 0)) AS dcg,
           sum(gain / log2(ideal_position + 1)) AS ideal_dcg
    FROM truth LEFT JOIN listed USING (user_id, item_id) GROUP BY user_id
)
SELECT *, dcg / ideal_dcg AS ndcg, avg(dcg / ideal_dcg) OVER () AS mean_ndcg FROM sums
"""

RERANK_LIFT_SQL = f"""
WITH placed AS (
    SELECT user_id, target, [
        row_number() OVER (PARTITION BY user_id ORDER BY pred DESC, item_id),
        row_number() OVER (PARTITION BY user_id ORDER BY rank_main NULLS LAST, item_id),
        row_number() OVER (PARTITION BY user_id ORDER BY rank_extra NULLS LAST, item_id)
    ] AS positions
    FROM ({SCORED_TABLE_SQL}) WHERE cohort = 'val'
),
orders AS (
    SELECT user_id, target, unnest(['ranker', 'main', 'extra']) AS ordering,
           unnest(positions) AS position
    FROM placed
)
SELECT ordering, count(DISTINCT user_id) AS users,
       count(*) FILTER (target = 1 AND position <= 20) AS hits_at_20,
       sum(target / position) / nullif(users, 0) AS mrr,
       sum(if(position <= 20, target / log2(position + 1), 0)) / nullif(users, 0) AS ndcg_at_20
FROM unnest(['ranker', 'main', 'extra']) AS t(ordering) LEFT JOIN orders USING (ordering)
GROUP BY ordering
"""
