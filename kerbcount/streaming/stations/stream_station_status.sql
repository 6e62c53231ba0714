SELECT station_id, max(arrival_ts) AS last_arrival_ts,
    last(weather ORDER BY arrival_ts, line_id) AS last_weather,
    last(volume ORDER BY arrival_ts, line_id) AS last_volume, last_volume > 6000 AS is_congested,
    count(*) AS records, count(*) FILTER (volume > 6000) AS alerts,
    (sum(volume) // count(*))::BIGINT AS avg_volume
FROM feed_readings
WHERE station_id IS NOT NULL
GROUP BY station_id
