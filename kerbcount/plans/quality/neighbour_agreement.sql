WITH pairs AS (
    SELECT s.station_id, a.volume AS own, b.volume AS next
    FROM stations s
    JOIN station_hours a ON a.station_id = s.station_id
    JOIN station_hours b ON b.station_id = s.next_station_id AND b.hour_start = a.hour_start
)
SELECT station_id, next_station_id, count(own) AS shared_hours,
    CASE WHEN sum(own) > 0 THEN sum(next) / sum(own) END AS volume_ratio,
    CASE WHEN min(own) < max(own) AND min(next) < max(next) THEN corr(own, next) END AS correlation
FROM stations LEFT JOIN pairs USING (station_id)
WHERE next_station_id IS NOT NULL
GROUP BY station_id, next_station_id
