-- The result of quality.check_foreign_keys, stated in DuckDB SQL.
SELECT 'job_responses' AS table_name, response_id, search_id AS missing_id
FROM job_responses ANTI JOIN job_searches USING (search_id)
WHERE search_id IS NOT NULL
UNION ALL
SELECT 'weather_responses', response_id, point_id
FROM weather_responses ANTI JOIN weather_points USING (point_id)
WHERE point_id IS NOT NULL
