WITH averages AS (
    SELECT 'hourly' AS report, 'PEAK_HOUR' AS high, 'LOWEST_HOUR' AS low, hour_label AS name,
        sum(volume) // count(*) AS mean
    FROM report_lines WHERE hour_label IS NOT NULL GROUP BY hour_label
    UNION ALL
    SELECT 'weather', 'HIGHEST_WEATHER', 'LOWEST_WEATHER', weather, sum(volume) // count(*)
    FROM report_lines GROUP BY weather
), sections AS (
    SELECT report, 0 AS section, name, name || chr(9) || mean AS line FROM averages
    UNION ALL
    SELECT report, 1, name, high || chr(9) || name || '  (avg = ' || mean || ' vehicles/hour)'
    FROM averages QUALIFY row_number() OVER (PARTITION BY report ORDER BY mean DESC, name) = 1
    UNION ALL
    SELECT report, 2, name, low || chr(9) || name || '  (avg = ' || mean || ' vehicles/hour)'
    FROM averages QUALIFY row_number() OVER (PARTITION BY report ORDER BY mean, name) = 1
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY section, name)::INTEGER AS position,
    line
FROM sections
