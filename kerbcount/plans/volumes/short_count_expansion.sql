WITH hours AS (
    SELECT station_id, date_time::DATE AS day, hour_of_day, sum(volume) // count(*) AS volume
    FROM station_counts WHERE volume BETWEEN 0 AND 20000 GROUP BY 1, 2, 3
), days AS (
    SELECT station_id, year(day)::INTEGER AS count_year, day, sum(volume) AS total
    FROM hours GROUP BY station_id, day HAVING count(*) = 24 AND total > 0
), levels AS (
    SELECT station_id, count_year, avg(mean) AS level
    FROM (SELECT station_id, count_year, avg(total) AS mean FROM days GROUP BY 1, 2, month(day))
    GROUP BY 1, 2 HAVING count(*) = 12
), factors AS (
    SELECT day, sum(level) / sum(total) AS factor
    FROM days JOIN levels USING (station_id, count_year) GROUP BY day
)
SELECT station_id, count_year, level IS NOT NULL AS is_permanent, count(*) AS complete_days,
    count(factor) AS factored_days, coalesce(level, avg(total * factor)) AS annual_daily_traffic
FROM days LEFT JOIN levels USING (station_id, count_year) LEFT JOIN factors USING (day)
GROUP BY station_id, count_year, level
