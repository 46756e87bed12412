-- The result of searches.document_key_filters, stated in DuckDB SQL.
-- DuckDB's own validity test admits NaN, Infinity and trailing commas, which the pattern rules out.
WITH texts AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT 'document' AS kind, doc_id AS id, response AS body FROM api_documents
        UNION ALL
        SELECT test_kind, filter_id, operand FROM saved_filters WHERE test_kind IN ('has_key', 'has_any', 'has_all')
    )
    WHERE json_valid(body)
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
), usable AS (
    SELECT * FROM texts WHERE kind = 'document' OR json_type(body) = if(kind = 'has_key', 'VARCHAR', 'ARRAY')
), keys AS (
    SELECT kind, id, unnest(json_keys(body)) AS key FROM usable
    UNION
    SELECT kind, id, part ->> '$'
    FROM (SELECT kind, id, unnest(list_append(json_extract(body, '$[*]'), CAST(body AS json))) AS part FROM usable)
    WHERE json_type(part) = 'VARCHAR'
    UNION
    -- The key NULL belongs to every document, so that has_all without keys passes them all.
    SELECT kind, id, NULL FROM usable WHERE kind IN ('document', 'has_all')
), wanted AS (
    SELECT id, key, if(kind = 'has_all', count(*) OVER (PARTITION BY id), 1) AS needed
    FROM keys
    WHERE kind != 'document'
)
SELECT wanted.id AS filter_id, held.id AS doc_id
FROM wanted
JOIN keys held ON held.kind = 'document' AND held.key IS NOT DISTINCT FROM wanted.key
GROUP BY wanted.id, held.id, needed
HAVING count(*) >= needed
