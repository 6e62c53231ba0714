WITH minutes AS (
    SELECT station_id, date_trunc('minute', arrival_ts) AS start, max(volume) AS peak
    FROM feed_readings GROUP BY 1, 2 HAVING max(volume) > 6000
)
SELECT s.station_id, a.start AS minute_start, a.peak AS peak_volume, s.next_station_id,
    max(b.start) AS next_minute_start, arg_max(b.peak, b.start) AS next_peak_volume
FROM stations s
JOIN minutes a ON a.station_id = s.station_id
JOIN minutes b ON b.station_id = s.next_station_id
    AND b.start BETWEEN a.start - INTERVAL 10 MINUTE AND a.start - INTERVAL 1 MINUTE
WHERE s.next_station_id <> s.station_id
GROUP BY 1, 2, 3, 4
