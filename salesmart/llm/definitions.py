"""Reference SQL, in DuckDB's dialect, that defines the expected output of some corpus queries."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def _extract_words_sql(pattern: str) -> str:
    lowercased = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercased}, '{pattern}')"


_WHITESPACE_WORDS_SQL = _extract_words_sql(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORDS_SQL = _extract_words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[at_word + 1 : at_word + width], ' ')
        FOR at_word IN range(len(words) - width + 1)
    ]) AS passage
    FROM items
), runs AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start, unnest([
        array_to_string(words[at_word + 1 : at_word + width], ' ')
        FOR at_word IN range(len(words) - width + 1)
    ]) AS passage
    FROM docs JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM runs JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[at_word + 1 : at_word + 4], ' ')
        FOR at_word IN range(greatest(len(words) - 3, 1))
    ]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(member) AS component_id,
       doc_id = min(member) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

# Covers all ``document_likelihoods`` columns except the network's score. Requires a ``crc32`` UDF
# registered in DuckDB.
UNIGRAM_LIKELIHOODS_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
           unnest(list_append({_WHITESPACE_WORDS_SQL}, ' ')) AS token
    FROM documents
), counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT total FROM totals) AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.5) / (SELECT total + 0.5 * (kinds + 1) FROM totals)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
