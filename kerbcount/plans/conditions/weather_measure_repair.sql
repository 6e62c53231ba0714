WITH own AS (
    SELECT station_id, district, date_trunc('hour', date_time) AS hour_start,
        median(temp) FILTER (temp BETWEEN 200 AND 340) AS t,
        median(rain_1h) FILTER (rain_1h BETWEEN 0 AND 500) AS r,
        median(snow_1h) FILTER (snow_1h BETWEEN 0 AND 500) AS s,
        median(clouds_all::DOUBLE) FILTER (clouds_all BETWEEN 0 AND 100) AS c
    FROM readings LEFT JOIN stations USING (station_id)
    WHERE station_id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY 1, 2, 3
), nearby AS (
    SELECT district, hour_start, median(t) AS dt, median(r) AS dr, median(s) AS ds, median(c) AS dc
    FROM own GROUP BY 1, 2
)
SELECT station_id, hour_start, coalesce(t, dt) AS temp, coalesce(r, dr) AS rain_1h,
    coalesce(s, ds) AS snow_1h, coalesce(c, dc) AS clouds_all,
    (list_count([temp, rain_1h, snow_1h, clouds_all]) - list_count([t, r, s, c]))::INT AS repaired
FROM own LEFT JOIN nearby USING (district, hour_start)
