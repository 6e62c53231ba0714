WITH timed AS (
    SELECT *, sensor_ts < arrival_ts - INTERVAL 10 MINUTE AS is_late,
        sensor_ts > arrival_ts + INTERVAL 10 MINUTE AS is_early
    FROM feed_readings WHERE station_id IS NOT NULL AND sensor_ts IS NOT NULL
)
SELECT station_id, date_trunc('hour', sensor_ts) AS hour_start,
    count(*) FILTER (NOT is_late AND NOT is_early) AS on_time, count(*) FILTER (is_late) AS late,
    count(*) FILTER (is_early) AS early,
    (sum(volume) FILTER (NOT is_late AND NOT is_early) // nullif(on_time, 0))::BIGINT AS avg_volume
FROM timed
GROUP BY 1, 2
