SELECT weather, count(*) AS records, (sum(volume) // count(*))::BIGINT AS avg_volume
FROM report_lines
GROUP BY weather
