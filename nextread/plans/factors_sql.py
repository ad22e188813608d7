"""DuckDB reference queries for the confidence matrix used in ALS training."""

from nextread.plans.splits_sql import HOLDOUT_SQL
from nextread.plans.vocabularies_sql import POSITIVE_SQL

PAIR_CONFIDENCE_SQL = f"""
SELECT user_id, item_id,
       sum(1 + timespent * seq / (SELECT greatest(max(seq), 1) FROM impressions)) AS confidence,
       count(*) AS row_count, max(seq) AS last_seq
FROM ({POSITIVE_SQL}) GROUP BY user_id, item_id
"""

CONFIDENCE_MATRIX_SQL = f"""
SELECT user_id, item_id, confidence
FROM ({PAIR_CONFIDENCE_SQL}) ANTI JOIN ({HOLDOUT_SQL}) USING (user_id, item_id)
"""
