WITH averages AS (
    SELECT weather AS name, sum(volume) // count(*) AS mean,
        weather || '  (avg = ' || mean || ' vehicles/hour)' AS summary
    FROM report_lines GROUP BY weather
), sections AS (
    SELECT 0 AS section, name AS label, mean::VARCHAR AS text FROM averages
    UNION ALL (SELECT 1, 'HIGHEST_WEATHER', summary FROM averages ORDER BY mean DESC, name LIMIT 1)
    UNION ALL (SELECT 2, 'LOWEST_WEATHER', summary FROM averages ORDER BY mean, name LIMIT 1)
)
SELECT row_number() OVER (ORDER BY section, label)::INTEGER AS position, label, text FROM sections
