-- The result of exploration.discover_record_keys, stated in DuckDB SQL.
-- DuckDB's own validity test admits NaN, Infinity and trailing commas, which the pattern rules out.
WITH bodies AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT 'person' AS kind, line_id AS row_id, text_json AS body FROM people_lines
        UNION ALL SELECT 'posting', response_id, response FROM job_responses
        UNION ALL SELECT 'envelope', response_id, response FROM weather_responses
    )
    WHERE json_valid(body)
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
), lists AS MATERIALIZED (
    SELECT kind, CAST(body AS json) AS list FROM bodies WHERE kind != 'envelope'
    UNION ALL
    SELECT 'observation', arg_max(part.value, part.id)
    FROM bodies, json_each(body) part
    WHERE kind = 'envelope' AND part.key = 'list'
    GROUP BY row_id
), objects AS (
    SELECT kind, unnest(json_extract(list, '$[*]')) AS value FROM lists
    UNION ALL
    SELECT kind, CAST(body AS json) FROM bodies WHERE kind = 'envelope'
)
SELECT kind AS record_kind, attr, count(*) AS records
FROM (SELECT kind, unnest(list_distinct(json_keys(value))) AS attr FROM objects)
GROUP BY kind, attr
