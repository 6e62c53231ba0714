SELECT station_id, hour_start + INTERVAL 1 HOUR AS gap_start,
    lead(hour_start) OVER (PARTITION BY station_id ORDER BY hour_start) AS gap_end,
    date_diff('hour', gap_start, gap_end) AS missing_hours
FROM station_hours
QUALIFY gap_end > gap_start
