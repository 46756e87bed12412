-- The result of quality.job_page_gaps, stated in DuckDB SQL.
-- DuckDB's own validity test admits NaN, Infinity and trailing commas, which the pattern rules out.
WITH calls AS (
    SELECT
        search_id, CAST(make_timestamp(epoch_us(captured_at)) AS date) AS capture_date, page_offset, response_id,
        regexp_matches(response, '^\s*\[') AND json_valid(response)
            AND NOT regexp_matches(regexp_replace(response, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
            AS delivered
    FROM job_responses
), offsets AS (
    SELECT DISTINCT search_id, CAST(unnest(range(0, wanted, page_size)) AS int) AS page_offset
    FROM job_searches
    WHERE page_size > 0
)
SELECT search_id, capture_date, page_offset, count(response_id) AS attempts
FROM offsets
JOIN (SELECT DISTINCT search_id, capture_date FROM calls) USING (search_id)
LEFT JOIN calls USING (search_id, capture_date, page_offset)
GROUP BY search_id, capture_date, page_offset
HAVING bool_or(delivered) IS NOT TRUE
