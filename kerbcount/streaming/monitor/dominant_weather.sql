WITH totals AS (
    SELECT batch_end + k * INTERVAL 5 SECOND AS window_end, weather AS name, sum(volume) AS total
    FROM (SELECT *, unnest(range(6)) AS k FROM feed_readings) GROUP BY 1, 2
)
SELECT window_end, first(name ORDER BY total DESC, name) AS weather,
    max(total)::BIGINT AS weather_volume, sum(total)::BIGINT AS window_volume, count(*) AS weathers
FROM totals
GROUP BY window_end
