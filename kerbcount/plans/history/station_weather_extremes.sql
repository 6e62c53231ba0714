WITH averages AS (
    SELECT station_id, weather, (sum(volume) // count(*))::BIGINT AS mean
    FROM report_lines WHERE station_id IS NOT NULL GROUP BY station_id, weather
)
SELECT station_id, station_name, count(*) AS weathers,
    first(weather ORDER BY mean DESC, weather) AS highest_weather, max(mean) AS highest_avg,
    first(weather ORDER BY mean, weather) AS lowest_weather, min(mean) AS lowest_avg
FROM averages LEFT JOIN stations USING (station_id)
GROUP BY station_id, station_name
