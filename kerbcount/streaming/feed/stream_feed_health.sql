SELECT date_trunc('minute', l.arrival_ts) AS minute_start, count(*) AS total_lines,
    count(*) FILTER (coalesce(line, '') = '') AS blank,
    count(*) FILTER (line <> '' AND l.volume IS NULL) AS malformed, count(l.volume) AS records,
    records - count(sensor_ts) AS bad_times,
    count(*) FILTER (sensor_ts < l.arrival_ts - INTERVAL 60 SECOND) AS delayed,
    count(DISTINCT l.station_id) AS senders
FROM feed_fields l LEFT JOIN feed_readings USING (line_id)
GROUP BY 1
