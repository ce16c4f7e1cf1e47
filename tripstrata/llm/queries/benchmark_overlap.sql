WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT is_item, id, row_no, size, unnest(range(len(words) - size + 1)) AS place,
           unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
    FROM texts, sizes
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT doc.row_no, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
WHERE NOT is_item
