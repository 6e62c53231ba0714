WITH marked AS (
    SELECT *, lag(hour_start) OVER w = hour_start - INTERVAL 1 HOUR AND lag(volume) OVER w = volume
        AS goes_on
    FROM station_hours WINDOW w AS (PARTITION BY station_id ORDER BY hour_start)
), runs AS (
    SELECT *, max(if(goes_on, NULL, hour_start)) OVER (PARTITION BY station_id ORDER BY hour_start)
        AS run_start
    FROM marked
)
SELECT station_id, run_start, max(hour_start) + INTERVAL 1 HOUR AS run_end,
    count(*) AS hours, volume
FROM runs
GROUP BY station_id, run_start, volume
HAVING count(*) >= 4
