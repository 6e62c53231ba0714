WITH totals AS (
    SELECT batch_end + k * INTERVAL 5 SECOND AS mark, weather, sum(volume)::BIGINT AS total,
        count(*) FILTER (k = 0) AS own_records, sum(volume) FILTER (k = 0) AS own_volume,
        count(*) FILTER (k = 0 AND volume > 6000) AS own_alerts
    FROM (SELECT *, unnest(range(6)) AS k FROM feed_readings) GROUP BY 1, 2
)
SELECT mark AS batch_end, sum(own_alerts)::BIGINT AS alerts,
    sum(sum(own_records)) OVER w::BIGINT AS records,
    (sum(sum(own_volume)) OVER w // sum(sum(own_records)) OVER w)::BIGINT AS avg_volume,
    list(weather ORDER BY weather) AS weathers, list(total ORDER BY weather) AS weather_volumes
FROM totals GROUP BY mark WINDOW w AS (ORDER BY mark)
