WITH averages AS (
    SELECT hour_label AS name, sum(volume) // count(*) AS mean,
        hour_label || '  (avg = ' || mean || ' vehicles/hour)' AS summary
    FROM report_lines WHERE hour_label IS NOT NULL GROUP BY hour_label
), sections AS (
    SELECT 0 AS section, name AS label, mean::VARCHAR AS text FROM averages
    UNION ALL (SELECT 1, 'PEAK_HOUR', summary FROM averages ORDER BY mean DESC, name LIMIT 1)
    UNION ALL (SELECT 2, 'LOWEST_HOUR', summary FROM averages ORDER BY mean, name LIMIT 1)
)
SELECT row_number() OVER (ORDER BY section, label)::INTEGER AS position, label, text FROM sections
