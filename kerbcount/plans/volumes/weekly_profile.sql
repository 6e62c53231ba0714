SELECT station_id, weekday, hour_of_day, count(*) AS records,
    (sum(volume) // count(*))::BIGINT AS avg_volume,
    list(volume ORDER BY volume)[(15 * count(*) + 99) // 100] AS p15,
    list(volume ORDER BY volume)[(50 * count(*) + 99) // 100] AS p50,
    list(volume ORDER BY volume)[(85 * count(*) + 99) // 100] AS p85
FROM station_counts
GROUP BY station_id, weekday, hour_of_day
