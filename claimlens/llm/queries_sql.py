"""Reference DuckDB SQL that the tests use to validate the corpus queries."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), tokens AS (
    SELECT side, id, row_no, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), ahead AS (
    SELECT side, id, row_no, n_words, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM tokens
), windows AS (
    SELECT DISTINCT id AS item_id, len(words) AS size, array_to_string(words, ' ') AS passage
    FROM ahead WHERE side = 'item' AND len(words) = least(n_words, 10)
), passages AS (
    SELECT row_no, place, size, array_to_string(words[:size], ' ') AS passage
    FROM ahead, (SELECT DISTINCT size FROM windows) WHERE side = 'document' AND len(words) >= size
), hit_words AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM passages JOIN windows USING (size, passage)
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE side = 'document'
"""
