"""DuckDB reference queries for the feature jobs."""

from nextread.operators.statistics import statistic_names
from nextread.plans.ingest_sql import CLEAN_VECTOR_EXPR
from nextread.plans.splits_sql import HISTORY_SQL

_STATISTICS_TEMPLATE = """
avg(t) FILTER ({rows}) AS {p}tm_{cl}mean,
median(t) FILTER ({rows}) AS {p}tm_{cl}median,
min(t) FILTER ({rows}) AS {p}tm_{cl}min,
max(t) FILTER ({rows}) AS {p}tm_{cl}max,
mode(t ORDER BY t) FILTER ({rows}) AS {p}tm_{cl}mode,
nullif(count(*) FILTER ({rows} AND t <> 0), 0) / nullif(count(*) FILTER ({rows} AND t = 0), 0)
    AS {p}{cl}read_ratio,
avg(r) FILTER ({rows} AND r <> -1) AS {p}lk_{cl}mean,
median(r) FILTER ({rows} AND r <> -1) AS {p}lk_{cl}median,
(sum(r) FILTER ({rows} AND r <> -1))::BIGINT AS {p}lk_{cl}sum,
mode(r ORDER BY r) FILTER ({rows} AND r <> -1) AS {p}lk_{cl}mode,
avg(r) FILTER ({rows} AND r <> 1) AS {p}dis_{cl}mean,
median(r) FILTER ({rows} AND r <> 1) AS {p}dis_{cl}median,
(sum(r) FILTER ({rows} AND r <> 1))::BIGINT AS {p}dis_{cl}sum,
mode(r ORDER BY r) FILTER ({rows} AND r <> 1) AS {p}dis_{cl}mode
"""


def _build_statistics_sql(table: str, group_key: str, prefix: str) -> str:
    overall_aggs = _STATISTICS_TEMPLATE.format(p=prefix, cl="", rows="true")
    engaged_aggs = _STATISTICS_TEMPLATE.format(
        p=prefix, cl="cl_", rows="(t <> 0 OR r <> 0)"
    )
    return f"""
    SELECT {group_key}, {overall_aggs}, {engaged_aggs}
    FROM (SELECT *, timespent AS t, coalesce(reaction, 0) AS r FROM {table}) GROUP BY ALL
    """


USER_FEATURES_SQL = _build_statistics_sql("impressions", "user_id", "us_")
ITEM_STATISTICS_SQL = _build_statistics_sql("impressions", "item_id", "it_")

HOLDOUT_FREE_FEATURES_SQL = f"""
WITH history AS ({HISTORY_SQL})
SELECT 'user' AS kind, * FROM ({_build_statistics_sql("history", "user_id AS id", "")})
UNION ALL
SELECT 'item', * FROM ({_build_statistics_sql("history", "item_id", "")})
"""

ITEM_PROFILE_SQL = f"""
SELECT item_id, source_id,
       {CLEAN_VECTOR_EXPR}::DOUBLE[]
       || list_transform([{", ".join(statistic_names("it_"))}]::DOUBLE[], lambda x: coalesce(x, 0))
           AS profile
FROM item_meta LEFT JOIN ({ITEM_STATISTICS_SQL}) USING (item_id)
"""
