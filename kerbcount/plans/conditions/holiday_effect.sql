WITH holidays AS (
    SELECT date_time::DATE AS day, min(holiday) AS holiday
    FROM readings WHERE holiday NOT IN ('', 'None') GROUP BY 1
), named AS (
    SELECT * FROM station_hours LEFT JOIN holidays ON day = hour_start::DATE
), ordinary AS (
    SELECT station_id, weekday, hour_of_day, avg(volume) AS expected
    FROM named WHERE holiday IS NULL GROUP BY 1, 2, 3
)
SELECT holiday, hour_of_day, count(*) AS hours, sum(volume)::BIGINT AS observed_volume,
    sum(expected) AS expected_volume,
    CASE WHEN expected_volume > 0 THEN observed_volume / expected_volume END AS ratio
FROM named JOIN ordinary USING (station_id, weekday, hour_of_day)
WHERE holiday IS NOT NULL
GROUP BY holiday, hour_of_day
