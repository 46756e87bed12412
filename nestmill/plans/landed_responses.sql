-- The result of landing.landing_append_by_day, stated in DuckDB SQL.
SELECT *, CAST(make_timestamp(epoch_us(captured_at)) AS date) AS capture_date
FROM (
    SELECT
        'jobs' AS api, response_id, search_id, CAST(NULL AS bigint) AS point_id, page_offset,
        response, captured_at, captured_by
    FROM job_responses
    UNION ALL
    SELECT 'weather', response_id, NULL, point_id, 0, response, captured_at, captured_by
    FROM weather_responses
)
