"""DuckDB reference queries for the correlated cross-occurrence (CCO) jobs."""

from nextread.plans.events_sql import (
    LOG_HOT_ITEMS_SQL,
    LOG_INDICATOR_EVENTS_SQL,
    FULL_LOG_CTE,
    build_latest_targets_sql,
    build_recent_history_sql,
)
from nextread.plans.splits_sql import HISTORY_SQL, HOLDOUT_SQL, PREPARE_SPLITS_SQL

_G_STATISTIC_EXPR = " + ".join(
    f"if({observed} > 0, 2 * {observed} * ln({observed} * n / ({row_total} * {column_total})), 0)"
    for observed, row_total, column_total in [
        ("k", "a", "b"),
        ("(a - k)", "a", "(n - b)"),
        ("(b - k)", "(n - a)", "b"),
        ("(n - a - b + k)", "(n - a)", "(n - b)"),
    ]
)


def build_correlators_sql(events: str) -> str:
    """Build a query for the top correlators per item and indicator, ranked by log-likelihood ratio."""
    return f"""
WITH capped AS (
    SELECT *, count(*) OVER (PARTITION BY indicator, target_id) AS audience
    FROM ({build_latest_targets_sql(events)})
),
counts AS (
    SELECT x.target_id AS item_id, y.indicator, y.target_id, x.audience AS a, y.audience AS b,
           count(*) AS k
    FROM capped x JOIN capped y USING (user_id)
    WHERE x.indicator = 'read-big' AND (y.indicator <> 'read-big' OR x.target_id <> y.target_id)
    GROUP BY ALL
),
scored AS (
    SELECT item_id, indicator, target_id, k AS users, round({_G_STATISTIC_EXPR}, 6) AS llr
    FROM (SELECT *, (SELECT count(DISTINCT user_id) FROM capped) AS n FROM counts)
    WHERE k * n > a * b
)
SELECT *, row_number() OVER (PARTITION BY item_id, indicator ORDER BY llr DESC, target_id) AS rank
FROM scored
QUALIFY rank <= if(indicator IN ('read-big', 'read-small', 'like'), 512, 256)
"""


LOG_CORRELATORS_SQL = build_correlators_sql(LOG_INDICATOR_EVENTS_SQL)


def _matches(correlators: str, events: str = LOG_INDICATOR_EVENTS_SQL) -> str:
    return f"""
SELECT user_id, indicator, item_id, llr::DECIMAL(24, 6) AS llr
FROM (
    SELECT DISTINCT user_id, indicator, unnest(targets) AS target_id
    FROM ({build_recent_history_sql(events)})
)
SEMI JOIN askers USING (user_id)
JOIN ({correlators}) USING (indicator, target_id)
"""


def build_recommendations_sql(
    correlators: str, hot_items: str, events: str = LOG_INDICATOR_EVENTS_SQL
) -> str:
    """Build a query that recommends items to the users in the ``askers`` relation from their ``events``."""
    return f"""
WITH hot AS ({hot_items}),
scores AS (
    SELECT user_id, item_id, sum(llr) AS score
    FROM (
        SELECT user_id, item_id, llr FROM ({_matches(correlators, events)})
        UNION ALL
        SELECT user_id, unnest((SELECT list(item_id) FROM hot)), 0 FROM askers
    )
    GROUP BY ALL
),
blacklist AS (
    SELECT user_id, target_id AS item_id FROM ({events})
    WHERE indicator IN ('read-big', 'read-small', 'like', 'dislike')
)
SELECT user_id, item_id, score::DOUBLE AS score, row_number() OVER (
           PARTITION BY user_id ORDER BY scores.score DESC, coalesce(hot_score, 0) DESC, item_id
       ) AS rank
FROM scores ANTI JOIN blacklist USING (user_id, item_id) LEFT JOIN hot USING (item_id)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY scores.score DESC, coalesce(hot_score, 0) DESC, item_id
) <= 250
"""


_RECOMMENDATIONS_SQL = build_recommendations_sql(LOG_CORRELATORS_SQL, LOG_HOT_ITEMS_SQL)

CCO_CORRELATORS_SQL = f"{FULL_LOG_CTE} SELECT * FROM ({LOG_CORRELATORS_SQL})"

CCO_RECOMMEND_SQL = f"""
{FULL_LOG_CTE}, askers AS (SELECT DISTINCT user_id FROM target_users) SELECT * FROM ({_RECOMMENDATIONS_SQL})
"""

CCO_CANDIDATES_SQL = f"""
WITH log AS ({HISTORY_SQL}),
askers AS (
    SELECT DISTINCT user_id, split AS cohort FROM ({PREPARE_SPLITS_SQL})
    WHERE split IN ('val', 'test')
)
SELECT user_id, item_id, cohort, score AS score_cco,
       row_number() OVER (PARTITION BY user_id ORDER BY rank) AS rank_cco
FROM ({_RECOMMENDATIONS_SQL}) JOIN askers USING (user_id) ANTI JOIN log USING (user_id, item_id)
WHERE cohort = 'val' OR item_id IN (SELECT item_id FROM fresh_items)
"""

CCO_INDICATOR_ABLATION_SQL = f"""
WITH log AS ({HISTORY_SQL}),
askers AS (SELECT DISTINCT user_id FROM ({PREPARE_SPLITS_SQL}) WHERE split = 'val'),
kept AS (
    SELECT user_id, indicator, item_id
    FROM ({_matches(LOG_CORRELATORS_SQL)}) ANTI JOIN log USING (user_id, item_id)
    GROUP BY user_id, indicator, item_id
    QUALIFY row_number() OVER (
        PARTITION BY user_id, indicator ORDER BY sum(llr) DESC, item_id
    ) <= 50
),
counts AS (
    SELECT indicator, count(DISTINCT user_id) AS served, count(seq) AS hits
    FROM unnest(['read-big', 'read-small', 'like', 'dislike', 'author', 'non_act']) AS t(indicator)
    LEFT JOIN kept USING (indicator) LEFT JOIN ({HOLDOUT_SQL}) USING (user_id, item_id)
    GROUP BY ALL
)
SELECT indicator, users, served, hits, hits / nullif(users, 0) AS recall
FROM (SELECT *, (SELECT count(*) FROM askers) AS users FROM counts)
"""
