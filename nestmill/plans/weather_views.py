"""SQL definitions of the saved weather views. Placeholders in braces refer to tables or views in the same warehouse."""

# Pre-aggregate each city's links by forecast before joining to its observations, so a city observed
# n times produces n rows per forecast instead of n * n. The measures are never broadcast,
# because they are much larger in memory than their file sizes suggest.
AGGREGATED_ANALYSIS_VIEW = """
WITH link_counts AS (
    SELECT city_id, forecast_id, count(*) AS links
    FROM {city_forecast_links}
    GROUP BY city_id, forecast_id
), city_forecasts AS (
    SELECT x.city_id, f.forecast_id, f.icon_id, f.category, f.description, f.icon_url, sum(x.links) AS copies
    FROM link_counts x
    LEFT JOIN {forecasts} f ON f.forecast_id = x.forecast_id
    GROUP BY ALL
), linked_cities AS (
    SELECT /*+ REBALANCE */ c.*, f.* EXCEPT (city_id)
    FROM {cities} c
    LEFT JOIN city_forecasts f ON f.city_id = c.city_id
    WHERE c.is_key
)
SELECT /*+ MERGE(m) */
    o.observation_id, o.response_id, o.pos, c.forecast_id, c.icon_id,
    o.captured_at, o.captured_by, o.ts AS forecast_timestamp, o.city_id, c.city_name,
    m.* EXCEPT (observation_id, city_id),
    c.api_id AS api_city_id, c.lat AS latitude, c.lon AS longitude,
    c.category AS forecast, c.description AS forecast_description, c.icon_url AS forecast_icon_url,
    coalesce(c.copies, 1) AS copies
FROM {observations} o
LEFT JOIN {measures} m ON m.observation_id = o.observation_id
LEFT JOIN linked_cities c ON c.city_id = o.city_id
"""

ANALYSIS_VIEW = """
SELECT folded.* EXCEPT (observation_id, response_id, pos, forecast_id, icon_id, copies)
FROM {weather_analysis_folded} folded
LATERAL VIEW explode(sequence(0, copies - 1, 10000)) AS chunk_start
LATERAL VIEW explode(array_repeat(true, CAST(least(copies - chunk_start, 10000) AS int))) AS copy
"""

OBSERVATION_CONDITIONS_VIEW = """
SELECT
    o.response_id, o.pos, x.condition_pos,
    o.captured_at, o.captured_by, o.ts AS forecast_timestamp, o.city_id, o.city_name,
    m.* EXCEPT (response_id, pos),
    o.api_id AS api_city_id, o.lat AS latitude, o.lon AS longitude,
    f.category AS forecast, f.description AS forecast_description, f.icon_url AS forecast_icon_url
FROM {observations} o
LEFT JOIN {measures} m ON m.response_id = o.response_id AND m.pos = o.pos
LEFT JOIN {observation_forecast_links} x ON x.response_id = o.response_id AND x.pos = o.pos
LEFT JOIN {forecasts} f ON f.forecast_id = x.forecast_id AND f.icon_id = x.icon_id
"""
