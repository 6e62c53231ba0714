WITH counted AS (
    SELECT hour(date_time)::INTEGER AS hour_of_day, weather_main AS weather,
        traffic_volume AS volume
    FROM readings WHERE date_time IS NOT NULL AND traffic_volume IS NOT NULL
)
SELECT ['hour_weather', 'hour', 'weather', 'all'][grouping(hour_of_day, weather) + 1] AS grain,
    hour_of_day, weather, count(*) AS records, (sum(volume) // count(*))::BIGINT AS avg_volume,
    max(volume) AS max_volume, count(*) FILTER (volume > 6000) AS congested
FROM counted
GROUP BY CUBE (hour_of_day, weather)
HAVING count(*) > 0
