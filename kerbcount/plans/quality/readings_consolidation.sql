WITH voted AS (
    SELECT *,
        count(traffic_volume) OVER (PARTITION BY station_id, date_time, traffic_volume) AS votes
    FROM readings WHERE station_id IS NOT NULL AND date_time IS NOT NULL
)
SELECT station_id, date_time, count(*) AS source_rows,
    list_sort(list_distinct(list(weather_main))) AS weathers,
    last(traffic_volume ORDER BY votes, traffic_volume) AS volume,
    count(DISTINCT traffic_volume) > 1 AS has_conflict
FROM voted
GROUP BY station_id, date_time
