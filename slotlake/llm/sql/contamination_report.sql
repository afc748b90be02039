WITH texts AS (
    SELECT doc_id, NULL AS item, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), split AS (
    SELECT doc_id, item, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item, least(len(words), 13) AS width,
        array_to_string(words[start:start + 12], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM split WHERE is_item)
    WHERE len(words) > 0
), places AS (
    SELECT doc_id, words, width, unnest(range(1, len(words) - width + 2)) AS start
    FROM split, (SELECT DISTINCT width FROM item_windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + places.width)) AS place
    FROM places
    JOIN item_windows ON phrase = array_to_string(words[start:start + places.width - 1], ' ')
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE NOT is_item
