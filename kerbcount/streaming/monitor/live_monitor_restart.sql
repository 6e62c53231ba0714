SELECT weather, count(*) FILTER (volume > 6000 AND k = 0) AS alerts,
    count(DISTINCT batch_end + k * INTERVAL 5 SECOND) AS windows,
    sum(volume)::BIGINT AS window_volume,
    (SELECT count(*) FROM feed_readings) AS records,
    (SELECT sum(volume) // count(*) FROM feed_readings)::BIGINT AS avg_volume
FROM (SELECT *, unnest(range(6)) AS k FROM feed_readings)
GROUP BY weather
