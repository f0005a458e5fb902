"""Corpus queries stated a second time in DuckDB SQL, so that tests can compare the two."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1),
        lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
),
passages AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM worded)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + width))))) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM passages JOIN windows USING (phrase) GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.doc_id = worded.id WHERE NOT is_item
"""
