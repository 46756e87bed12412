-- DuckDB: the words of each document that lie in a 13-word window of a benchmark item, found by their spelling.
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
), worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, is_item, size, unnest(range(len(words) - size + 1)) AS skipped,
        unnest([array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS spelling
    FROM worded JOIN lengths ON NOT is_item OR size = least(len(words), 13)
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.skipped, doc.skipped + doc.size)) AS place
    FROM windows AS doc JOIN windows AS item USING (spelling)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS words_hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
