WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY arrival_ts, line_id) AS n
    FROM feed_readings WHERE station_id IS NOT NULL AND volume > 6000
), notified AS (
    SELECT station_id, n, arrival_ts AS sent, 0::BIGINT AS suppressed_before FROM alerts WHERE n = 1
    UNION ALL
    SELECT a.station_id, min(a.n), min(a.arrival_ts), min(a.n - p.n - 1)
    FROM notified p
    JOIN alerts a ON a.station_id = p.station_id AND a.arrival_ts >= p.sent + INTERVAL 15 MINUTE
    GROUP BY a.station_id
)
SELECT line_id, station_id, arrival_ts, volume, suppressed_before
FROM notified JOIN alerts USING (station_id, n)
