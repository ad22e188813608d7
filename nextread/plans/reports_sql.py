"""DuckDB SQL reference queries for the reports."""

from nextread.plans.candidates_sql import (
    COHORT_EXPR,
    MARKED_CANDIDATES_SQL,
    RAW_CANDIDATES_SQL,
    SHORTLISTS_SQL,
)
from nextread.plans.lists_sql import RETRIEVER_TOP_LISTS_SQL

CANDIDATE_FUNNEL_SQL = f"""
WITH marked AS ({MARKED_CANDIDATES_SQL}),
short AS ({SHORTLISTS_SQL}),
left_after AS (
    SELECT source, {COHORT_EXPR} AS cohort, 'raw' AS stage, user_id FROM ({RAW_CANDIDATES_SQL})
    UNION ALL SELECT source, cohort, 'scored', user_id FROM marked
    UNION ALL SELECT source, cohort, 'fresh', user_id FROM marked WHERE is_fresh
    UNION ALL SELECT source, cohort, 'unseen', user_id FROM marked WHERE is_fresh AND is_unseen
    UNION ALL SELECT source, cohort, 'capped', user_id FROM short
    UNION ALL SELECT source, cohort, 'featured', user_id
              FROM short SEMI JOIN impressions USING (user_id) SEMI JOIN item_meta USING (item_id)
),
grid AS (
    SELECT *, unnest(['raw', 'scored', 'fresh', 'unseen', 'capped', 'featured']) AS stage
    FROM (SELECT source, unnest(['val', 'test']) AS cohort FROM unnest(['main', 'extra']) t(source))
)
SELECT source, cohort, stage, count(user_id) AS row_count, count(DISTINCT user_id) AS users
FROM grid LEFT JOIN left_after USING (source, cohort, stage) GROUP BY ALL
"""

COLD_START_REPORT_SQL = """
WITH fresh AS (SELECT DISTINCT item_id AS fresh_id FROM fresh_items),
counts AS (
    SELECT user_id, count(seq) AS seen_rows,
           count(*) FILTER (timespent <> 0 OR reaction <> 0) AS engaged_rows,
           count(*) FILTER (timespent <> 0 OR reaction = 1) AS positive_rows,
           (SELECT count(*) FROM fresh) - count(DISTINCT fresh_id) AS fresh_unseen
    FROM (SELECT DISTINCT user_id FROM target_users)
    LEFT JOIN impressions USING (user_id) LEFT JOIN fresh ON fresh_id = item_id
    GROUP BY user_id
)
SELECT *, CASE WHEN seen_rows = 0 THEN 'no_history' WHEN engaged_rows = 0 THEN 'never_engaged'
               WHEN positive_rows = 0 THEN 'no_positive' ELSE 'ready' END AS status
FROM counts
"""

AUTHOR_EXPOSURE_SQL = f"""
SELECT source_id, count(DISTINCT item_id) AS fresh,
       count(DISTINCT item_id) FILTER (user_id IS NOT NULL) AS recommended,
       count(user_id) AS slots, count(DISTINCT user_id) AS users,
       count(user_id) / nullif(sum(count(user_id)) OVER (), 0) AS slot_share
FROM (SELECT DISTINCT item_id FROM fresh_items)
LEFT JOIN item_meta USING (item_id)
LEFT JOIN (SELECT user_id, unnest(item_id) AS item_id FROM ({RETRIEVER_TOP_LISTS_SQL}))
    USING (item_id)
GROUP BY source_id
"""
