SELECT station_id, hour_label, count(*) AS records, (sum(volume) // count(*))::BIGINT AS avg_volume,
    row_number() OVER (PARTITION BY station_id ORDER BY avg_volume DESC, hour_label) = 1 AS is_peak,
    row_number() OVER (PARTITION BY station_id ORDER BY avg_volume, hour_label) = 1 AS is_lowest
FROM report_lines
WHERE station_id IS NOT NULL AND hour_label IS NOT NULL
GROUP BY station_id, hour_label
