"""DuckDB reference queries for scoring candidates with a saved ranker."""

from nextread.plans.candidates_sql import (
    FEATURE_VALUES_EXPR,
    RANKING_TABLE_SQL,
    SCALAR_FEATURES,
)

_FEATURE_NAMES = [*SCALAR_FEATURES, *(f"e{index}" for index in range(64))]

# The enclosing query must define a ``candidates`` relation.
CANDIDATE_SCORES_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM candidates),
cells AS MATERIALIZED (
    SELECT id, unnest({_FEATURE_NAMES}) AS feature, unnest({FEATURE_VALUES_EXPR}) AS x FROM numbered
),
nodes AS MATERIALIZED (
    SELECT tree_id, unnest(range(len(features))) AS node, unnest(features) AS feature,
           unnest(thresholds) AS threshold, unnest(missing_left) AS missing_left,
           unnest(left_child) AS left_child, unnest(right_child) AS right_child
    FROM ranker_trees
),
walk(id, tree_id, node) AS (
    SELECT id, unnest((SELECT list(tree_id) FROM ranker_trees)), 0 FROM numbered
    UNION ALL
    SELECT id, tree_id,
           if(if(x IS NULL OR isnan(x), missing_left, x <= threshold), left_child, right_child)
    FROM walk LEFT JOIN nodes USING (tree_id, node) LEFT JOIN cells USING (id, feature)
    WHERE node >= 0
),
predictions AS (
    SELECT id, sum(leaf_values[-node] ORDER BY tree_id) AS pred
    FROM walk JOIN ranker_trees USING (tree_id) WHERE node < 0 GROUP BY ALL
)
SELECT numbered.*, coalesce(pred, 0) AS pred FROM numbered LEFT JOIN predictions USING (id)
"""

SCORED_TABLE_SQL = f"""
WITH candidates AS ({RANKING_TABLE_SQL}) SELECT * FROM ({CANDIDATE_SCORES_SQL})
"""

SCORE_CANDIDATES_SQL = f"""
SELECT user_id, item_id, cohort, target, pred,
       row_number() OVER (PARTITION BY user_id ORDER BY pred DESC, item_id) - 1 AS rank
FROM ({SCORED_TABLE_SQL})
"""

PREDICT_TOP_LISTS_SQL = f"""
SELECT user_id, list(item_id ORDER BY rank) AS item_id
FROM ({SCORE_CANDIDATES_SQL}) WHERE cohort = 'test' AND rank < 20 GROUP BY user_id
"""
