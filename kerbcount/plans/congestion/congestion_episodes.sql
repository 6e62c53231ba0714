WITH marked AS (
    SELECT *, lag(hour_start) OVER (PARTITION BY station_id ORDER BY hour_start)
        = hour_start - INTERVAL 1 HOUR AS goes_on
    FROM station_hours WHERE volume > 6000
), episodes AS (
    SELECT *, max(if(goes_on, NULL, hour_start)) OVER (PARTITION BY station_id ORDER BY hour_start)
        AS episode_start
    FROM marked
)
SELECT station_id, episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
    count(*) AS hours, first(hour_start ORDER BY volume DESC, hour_start) AS peak_start,
    max(volume) AS peak_volume, sum(volume - 6000)::BIGINT AS excess_volume
FROM episodes
GROUP BY station_id, episode_start
