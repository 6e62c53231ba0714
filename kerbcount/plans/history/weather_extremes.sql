WITH averages AS (
    SELECT weather, (sum(volume) // count(*))::BIGINT AS avg_volume
    FROM report_lines GROUP BY weather
)
(SELECT 'HIGHEST_WEATHER' AS label, * FROM averages ORDER BY avg_volume DESC, weather LIMIT 1)
UNION ALL
(SELECT 'LOWEST_WEATHER', * FROM averages ORDER BY avg_volume, weather LIMIT 1)
