"""DuckDB SQL reference query for exact content-based retrieval, using brute-force scoring."""

from nextread.plans.ingest_sql import CLEAN_VECTOR_EXPR
from nextread.plans.vocabularies_sql import POSITIVE_SQL

TOP_ITEMS_BY_VECTOR_SQL = f"""
WITH entries AS (
    SELECT item_id, unnest(range(64)) AS axis, unnest({CLEAN_VECTOR_EXPR}::DOUBLE[]) AS x FROM item_meta
),
own AS (
    SELECT DISTINCT user_id, item_id FROM ({POSITIVE_SQL}) SEMI JOIN target_users USING (user_id)
),
tastes AS (SELECT user_id, axis, sum(x) AS y FROM own JOIN entries USING (item_id) GROUP BY ALL),
scores AS (
    SELECT user_id, item_id, round(sum(x * y), 6) AS score
    FROM tastes JOIN entries USING (axis) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) - 1 AS rank
FROM scores ANTI JOIN own USING (user_id, item_id)
QUALIFY rank < 250
"""
