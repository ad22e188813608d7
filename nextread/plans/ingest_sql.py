"""DuckDB reference queries for the ingestion jobs."""

INGEST_IMPRESSIONS_SQL = """
SELECT seq, user_id, item_id, timespent, coalesce(reaction, 0) AS reaction,
       item_id IN (SELECT item_id FROM item_meta) AS known_item,
       CASE WHEN timespent < 0 THEN 'negative_time'
            WHEN reaction NOT IN (-1, 0, 1) THEN 'bad_reaction' END AS problem
FROM impressions
"""

# DuckDB scans Parquet in storage order, and an empty OVER () clause preserves that order.
NUMBER_LOG_ROWS_SQL = """
SELECT seq, stored_position, row_number() OVER (ORDER BY seq) - 1 AS time_position,
       max(seq) OVER (ORDER BY stored_position) > seq AS late
FROM (SELECT seq, row_number() OVER () - 1 AS stored_position FROM impressions)
"""

INGEST_UNNUMBERED_LOG_SQL = """
SELECT row_number() OVER () - 1 AS seq, user_id, item_id, timespent, reaction FROM impressions
"""

CLEAN_VECTOR_EXPR = """
list_transform(range(1, 65), lambda i: if(isfinite(embeddings[i]), embeddings[i], 0::FLOAT))
"""

INGEST_ITEM_META_SQL = f"""
SELECT item_id, source_id, {CLEAN_VECTOR_EXPR} AS vector,
       CASE WHEN coalesce(len(embeddings), 0) = 0 THEN 'no_vector'
            WHEN len(embeddings) <> 64 THEN 'wrong_length'
            WHEN len(list_filter(embeddings, lambda x: isfinite(x))) < 64 THEN 'bad_entry'
            WHEN source_id IS NULL THEN 'no_author' END AS problem
FROM item_meta
"""

INGEST_ID_LISTS_SQL = """
SELECT 'user' AS kind, user_id AS id, count(*) AS copies,
       user_id IN (SELECT user_id FROM impressions) AS in_log
FROM target_users GROUP BY user_id
UNION ALL
SELECT 'item', item_id, count(*), item_id IN (SELECT item_id FROM impressions)
FROM fresh_items GROUP BY item_id
"""

IS_VALID_FEED_ROW_EXPR = """
coalesce(event_time IS NOT NULL
    AND regexp_full_match(entity_id, '[0-9]{1,18}')
    AND regexp_full_match(target_entity_id, '[0-9]{1,18}')
    AND entity_type = 'user' AND target_entity_type = 'item'
    AND event IN ('read-big', 'read-small', 'like', 'dislike', 'non_act'), false)
"""

EVENT_STORE_SQL = f"""
SELECT entity_id::BIGINT AS user_id, target_entity_id::BIGINT AS item_id, event,
       make_timestamp(epoch_us(event_time)) AS event_time,
       make_timestamp(epoch_us(min(received_at))) AS first_received
FROM feed_events WHERE {IS_VALID_FEED_ROW_EXPR} GROUP BY ALL
"""
