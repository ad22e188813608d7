"""Brute-force DuckDB SQL reference queries for the corpus jobs that have exact results."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

ARCHIVE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), linked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to, coalesce(url, 'about:blank') AS url
FROM linked
"""

_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = rf"""regexp_extract_all(
    {_LOWER_ASCII_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[i : i + size - 1], ' ') AS gram
    FROM items, unnest(generate_series(1, len(words) - size + 1)) AS starts(i)
    WHERE size > 0
), grams AS (
    SELECT doc_id, i, array_to_string(words[i : i + size - 1], ' ') AS gram
    FROM (SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS i
          FROM texts, (SELECT DISTINCT size FROM windows))
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + size)) AS word
    FROM grams JOIN windows USING (gram)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS found,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

_WHITESPACE_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WHITESPACE_WORDS_SQL.format(_LOWER_ASCII_SQL.format("coalesce(text, '')"))} AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_sort(list_distinct(list_transform(
               generate_series(1, greatest(len(words) - 3, least(len(words), 1))),
               lambda i: array_to_string(words[i : i + 3], ' ')))) AS shingles
    FROM texts
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
), classes AS (
    SELECT doc_id, min(other) AS component_id, count(*) AS component_size FROM reached GROUP BY ALL
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       if(len(shingles) = 0, 1, count(*) OVER (PARTITION BY shingles)) AS n_copies,
       component_size
FROM sets JOIN classes USING (doc_id)
"""

# Builds the prefix trie from a ``chats`` relation with columns ``conv_id`` and ``turns``.
PREFIX_TRIE_SQL = f"""
WITH prefixes AS (
    SELECT conv_id, turns[1 : depth] AS prefix, depth = len(turns) AS has_ended
    FROM (SELECT *, unnest(generate_series(0, len(turns))) AS depth FROM chats)
), nodes AS MATERIALIZED (
    SELECT prefix, min(conv_id) AS conv_id, len(prefix) AS depth, count(*) AS n_convs,
           coalesce(len({_WHITESPACE_WORDS_SQL.format("prefix[-1].text")}), 0) AS n_words,
           string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (has_ended) AS ended
    FROM prefixes GROUP BY prefix
), linked AS (
    SELECT node.*, parent.conv_id AS parent_conv_id, coalesce(children, 0) AS n_children
    FROM nodes node
    LEFT JOIN nodes parent ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[: -2]
    LEFT JOIN (SELECT prefix[: -2] AS stem, count(*) AS children
               FROM nodes WHERE depth > 0 GROUP BY stem) ON stem = node.prefix
), subtrees AS (
    SELECT prefix[1 : top] AS prefix, count(*) FILTER (n_children = 0) AS n_leaves,
           sum((n_convs - 1) * n_words)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(generate_series(0, depth)) AS top FROM linked)
    GROUP BY 1
)
SELECT conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
       sha256(coalesce(ended, '')) AS ends_sha256, n_words
FROM linked JOIN subtrees USING (prefix)
"""

COLLECT_TURNS_SQL = """
SELECT conv_id, list({'role': role, 'text': text} ORDER BY turn NULLS FIRST, role, text) AS turns
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
      FROM conversations WHERE conv_id IS NOT NULL)
GROUP BY conv_id
"""

SHARED_PREFIXES_SQL = f"WITH chats AS ({COLLECT_TURNS_SQL}) FROM ({PREFIX_TRIE_SQL})"
