-- DuckDB: what is left of each document without the 50-byte strings that a document with a smaller id has too.
WITH encoded AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS all_bytes FROM documents
), bytes AS (
    SELECT doc_id, unnest(all_bytes) AS byte, unnest(range(len(all_bytes))) AS place FROM encoded
), tens AS (
    SELECT *, string_agg(byte, '') OVER (in_text ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM bytes WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), strings AS (
    SELECT doc_id, place, byte, ten || lead(ten, 10) OVER in_text || lead(ten, 20) OVER in_text
        || lead(ten, 30) OVER in_text || lead(ten, 40) OVER in_text AS fifty
    FROM tens WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), starts AS (
    SELECT doc_id, place, byte, (len(fifty) = 100 AND min(doc_id) OVER (PARTITION BY fifty) < doc_id) IS TRUE AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
