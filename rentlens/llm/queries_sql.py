"""The corpus queries that SQL can state, restated for DuckDB. The tests compare the queries with these."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
  SELECT doc_id, length(coalesce(text, '')) AS code_points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY normal ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normal) AS group_size, doc_id = keep_id AS kept, sha256(normal) AS text_sha256
FROM normalised
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
grams AS MATERIALIZED (
  SELECT item_id, width, words[at_word] AS first_word, words[at_word : at_word + width - 1] AS gram
  FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS at_word FROM items WHERE width > 0)
),
places AS (
  SELECT doc_id, at_word, word, list(word) OVER (
    PARTITION BY doc_id ORDER BY at_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
  ) AS ahead
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS at_word FROM docs)
),
hits AS (
  SELECT doc_id, item_id, unnest(range(at_word, at_word + width)) AS hit
  FROM places JOIN grams ON word = first_word AND ahead[1 : width] = gram
),
totals AS (
  SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
  FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, listed IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""
