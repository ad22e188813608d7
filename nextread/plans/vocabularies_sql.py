"""DuckDB SQL reference queries for the vocabulary jobs."""

POSITIVE_SQL = "SELECT * FROM impressions WHERE timespent <> 0 OR reaction = 1"

ID_VOCABULARIES_SQL = f"""
SELECT kind, id, count(*) AS freq,
       row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, id) - 1 AS code
FROM (
    SELECT unnest(['user', 'item']) AS kind, unnest([user_id, item_id]) AS id FROM ({POSITIVE_SQL})
)
GROUP BY kind, id
"""

ENCODE_DECODE_ITEMS_SQL = f"""
WITH vocabulary AS (SELECT * FROM ({ID_VOCABULARIES_SQL}) WHERE kind = 'item' AND code < 500)
SELECT seq, item_id, own.id IS NOT NULL AS known, used.code, used.id AS decoded_id
FROM impressions
LEFT JOIN vocabulary own ON own.id = item_id
JOIN vocabulary used ON used.code = coalesce(own.code, 0)
"""
