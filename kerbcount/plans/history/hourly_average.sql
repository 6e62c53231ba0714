SELECT hour_label, count(*) AS records, (sum(volume) // count(*))::BIGINT AS avg_volume
FROM report_lines
WHERE hour_label IS NOT NULL
GROUP BY hour_label
