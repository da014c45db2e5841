"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM words WHERE words <> []),
shingles AS (
    SELECT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle, count(*) AS weight
    FROM places GROUP BY ALL
),
totals AS (SELECT doc_id, sum(weight) AS total FROM shingles GROUP BY doc_id),
overlapping AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, sum(least(one.weight, other.weight)) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one_id, other_id
    FROM overlapping JOIN totals AS one ON one.doc_id = one_id JOIN totals AS other ON other.doc_id = other_id
    WHERE 5 * common >= 4 * (one.total + other.total - common)
    UNION
    SELECT one.doc_id, other.doc_id
    FROM documents AS one JOIN documents AS other ON coalesce(one.text, '') = coalesce(other.text, '')
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links ON one_id = doc_id
)
SELECT doc_id, min(origin) AS class_id FROM reached GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH
texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
items AS (SELECT item_id, words, least(len(words), 10) AS width FROM words WHERE item_id IS NOT NULL AND words <> []),
sought AS (
    SELECT item_id, array_to_string(words[place : place + width - 1], ' ') AS run
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)
),
runs AS (
    SELECT doc_id, place, width, array_to_string(words[place : place + width - 1], ' ') AS run
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS place
        FROM words, (SELECT DISTINCT width FROM items) WHERE doc_id IS NOT NULL
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM runs JOIN sought USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
