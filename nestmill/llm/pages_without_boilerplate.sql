-- DuckDB: each document without the lines that over 2 percent, and at least five, of its source's documents have.
-- Two documents are enough where they make up half of the source or more.
WITH pages AS (
    SELECT doc_id, source, text, if(text <> '', string_split(text, chr(10)), []) AS all_lines,
        count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, site_pages, unnest(all_lines) AS line, unnest(range(len(all_lines))) AS place FROM pages)
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS holders,
        content <> '' AND 100 * holders > 2 * site_pages
            AND (holders >= 5 OR (holders >= 2 AND 2 * holders >= site_pages)) AS dropped
    FROM lines
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (dropped) AS lost,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS rest
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, len(all_lines) AS n_lines, coalesce(lost, 0) AS n_dropped, coalesce(rest, text) AS clean_text
FROM pages LEFT JOIN rebuilt USING (doc_id)
