WITH steps AS (
    SELECT *, lead(volume) OVER w AS b, date_diff('hour', hour_start, lead(hour_start) OVER w) AS n
    FROM station_hours WINDOW w AS (PARTITION BY station_id ORDER BY hour_start)
)
SELECT station_id, hour_start, volume, false AS is_filled FROM station_hours
UNION ALL
SELECT station_id, hour_start + k * INTERVAL 1 HOUR, (volume * (n - k) + b * k) // n, true
FROM (SELECT *, unnest(range(1, n)) AS k FROM steps WHERE n <= 7)
