"""Brute-force DuckDB reference implementations of the ``queries`` that can be fully expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words"
)
_ALPHANUMERIC_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))])
               AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
entries AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM texts
    UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id)),
components AS (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY ALL)
SELECT doc_id, n AS n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM components JOIN sizes USING (doc_id)"""

SHARED_WINDOWS_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL}, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS phrase
    FROM items WHERE n > 0),
phrases AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS start,
           unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + n)) AS word FROM phrases JOIN windows USING (phrase)),
sizes AS (SELECT doc_id, len(words) AS n_words FROM texts)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
