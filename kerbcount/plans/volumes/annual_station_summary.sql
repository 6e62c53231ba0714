WITH years AS (
    SELECT station_id, year(hour_start)::INTEGER AS count_year, count(*) AS hours,
        list(volume ORDER BY volume DESC)[30] AS design_hour_volume
    FROM station_hours GROUP BY 1, 2
), complete AS (
    SELECT station_id, hour_start::DATE AS day, sum(volume) AS total
    FROM station_hours GROUP BY 1, 2 HAVING count(*) = 24
), weekdays AS (
    SELECT station_id, year(day)::INTEGER AS count_year, count(*) AS days, avg(total) AS mean
    FROM complete GROUP BY 1, 2, isodow(day)
)
SELECT station_id, count_year, hours, coalesce(sum(days), 0)::BIGINT AS complete_days,
    if(count(mean) = 7, avg(mean), NULL) AS avg_daily_traffic, design_hour_volume
FROM years LEFT JOIN weekdays USING (station_id, count_year)
GROUP BY station_id, count_year, hours, design_hour_volume
