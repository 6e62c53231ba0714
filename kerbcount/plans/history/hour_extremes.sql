WITH averages AS (
    SELECT hour_label, (sum(volume) // count(*))::BIGINT AS avg_volume
    FROM report_lines WHERE hour_label IS NOT NULL GROUP BY hour_label
)
(SELECT 'PEAK_HOUR' AS label, * FROM averages ORDER BY avg_volume DESC, hour_label LIMIT 1)
UNION ALL
(SELECT 'LOWEST_HOUR', * FROM averages ORDER BY avg_volume, hour_label LIMIT 1)
