"""DuckDB reference queries for the candidate jobs."""

from nextread.operators.statistics import statistic_names
from nextread.plans.features_sql import USER_FEATURES_SQL
from nextread.plans.splits_sql import LAST_ENGAGED_SQL

COHORT_EXPR = "if(user_id IN (SELECT user_id FROM target_users), 'test', 'val')"

# The enclosing query must define a ``pairs`` relation.
FLAGGED_PAIRS_SQL = f"""
SELECT pairs.*, {COHORT_EXPR} AS cohort, (held.seq IS NOT NULL)::INT AS target,
       {COHORT_EXPR} = 'val' OR item_id IN (SELECT item_id FROM fresh_items) AS is_fresh,
       held.seq IS NOT NULL OR shown.times IS NULL AS is_unseen
FROM pairs
LEFT JOIN ({LAST_ENGAGED_SQL}) held USING (user_id, item_id)
LEFT JOIN (SELECT user_id, item_id, count(*) AS times FROM impressions GROUP BY ALL) shown
    USING (user_id, item_id)
"""

RAW_CANDIDATES_SQL = """
SELECT 'main' AS source, * FROM main_candidates UNION ALL SELECT 'extra', * FROM extra_candidates
"""

MARKED_CANDIDATES_SQL = f"""
WITH pairs AS (
    SELECT source, user_id, item_id, max(score) AS score, row_number() OVER (
               PARTITION BY source, user_id ORDER BY max(score) DESC, item_id
           ) - 1 AS rank_before
    FROM ({RAW_CANDIDATES_SQL}) WHERE isfinite(score) GROUP BY source, user_id, item_id
)
{FLAGGED_PAIRS_SQL}
"""

SHORTLISTS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY source, user_id ORDER BY rank_before) AS rank_after
FROM ({MARKED_CANDIDATES_SQL}) WHERE is_fresh AND is_unseen
QUALIFY rank_after <= 50
"""

FILTER_CANDIDATES_SQL = f"""
SELECT user_id, item_id, cohort, score, rank_before AS rank, target
FROM ({SHORTLISTS_SQL}) WHERE source = 'main'
"""

_LABELLED_BLEND_SQL = f"""
WITH short AS ({SHORTLISTS_SQL})
SELECT user_id, item_id, cohort, target, m.score AS score_main, m.rank_before AS rank_main,
       x.score AS score_extra, x.rank_after AS rank_extra
FROM (SELECT * FROM short WHERE source = 'main') m
FULL JOIN (SELECT * FROM short WHERE source = 'extra') x USING (user_id, item_id, cohort, target)
"""

BLEND_CANDIDATES_SQL = f"SELECT * EXCLUDE (target) FROM ({_LABELLED_BLEND_SQL})"

RANKING_TABLE_SQL = f"""
SELECT * FROM ({_LABELLED_BLEND_SQL})
JOIN ({USER_FEATURES_SQL}) USING (user_id) JOIN item_meta USING (item_id)
"""

SCALAR_FEATURES = [
    *("score_main", "rank_main", "score_extra", "rank_extra"),
    *statistic_names("us_"),
    "source_id",
]
FEATURE_VALUES_EXPR = f"""
[{", ".join(SCALAR_FEATURES)}]::DOUBLE[]
|| list_transform(range(1, 65), lambda i: embeddings[i]::DOUBLE)
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT user_id, item_id, cohort, target,
       list_transform({FEATURE_VALUES_EXPR}, lambda x: if(isfinite(x), x, NULL)) AS features
FROM ({RANKING_TABLE_SQL})
"""

LABELLED_SOURCES_SQL = f"""
SELECT source, user_id, item_id, score, target,
       row_number() OVER (PARTITION BY source, user_id ORDER BY rank_before) AS position
FROM ({MARKED_CANDIDATES_SQL}) WHERE cohort = 'val' AND is_unseen
"""

LABELLED_SQL = f"SELECT * FROM ({LABELLED_SOURCES_SQL}) WHERE source = 'main'"

CANDIDATE_GROUPS_SQL = f"""
SELECT user_id, count(*) AS group_size, sum(target)::BIGINT AS positives,
       (sum(count(*)) OVER (ORDER BY user_id) - count(*))::BIGINT AS group_start
FROM ({LABELLED_SQL}) GROUP BY user_id
"""

DROP_UNLABELED_GROUPS_SQL = f"""
SELECT user_id, item_id, score, target FROM ({LABELLED_SQL})
QUALIFY max(target) OVER (PARTITION BY user_id) = 1
"""

DOWNSAMPLE_NEGATIVES_SQL = f"""
SELECT user_id, item_id, score, target FROM ({LABELLED_SQL})
QUALIFY target = 1 OR row_number() OVER (
    PARTITION BY target ORDER BY md5('33:' || user_id || ':' || item_id)[:8], user_id, item_id
) <= (3 * count(*) OVER (PARTITION BY target) + 9) // 10
"""

USER_SPLITS_SQL = f"""
SELECT user_id, CASE WHEN place <= (n + 4) // 5 THEN 'eval'
                     WHEN place <= (n + 4) // 5 + (n - (n + 4) // 5 + 4) // 5 THEN 'tune'
                     ELSE 'fit' END AS split
FROM (
    SELECT user_id, row_number() OVER (ORDER BY md5('42:' || user_id)[:8], user_id) AS place,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT user_id FROM ({LABELLED_SQL}))
)
"""

SPLIT_RANKER_USERS_SQL = f"""
SELECT user_id, item_id, target, split
FROM ({LABELLED_SQL}) JOIN ({USER_SPLITS_SQL}) USING (user_id)
"""
