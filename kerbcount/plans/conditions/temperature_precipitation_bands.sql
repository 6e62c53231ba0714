SELECT if(temp BETWEEN 200 AND 340, try_cast(floor(temp / 5) * 5 AS INTEGER), NULL) AS temp_band,
    CASE WHEN (rain_1h BETWEEN 0 AND 500 AND snow_1h BETWEEN 0 AND 500) IS NOT TRUE THEN 'unknown'
         WHEN snow_1h > 0 THEN 'snow' WHEN rain_1h >= 2.5 THEN 'heavy_rain'
         WHEN rain_1h > 0 THEN 'light_rain' ELSE 'dry' END AS precipitation,
    count(*) AS records, (sum(traffic_volume) // count(*))::BIGINT AS avg_volume,
    count(*) FILTER (traffic_volume > 6000) AS congested
FROM readings
WHERE traffic_volume IS NOT NULL
GROUP BY 1, 2
