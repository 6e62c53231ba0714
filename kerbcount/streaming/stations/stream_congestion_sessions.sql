WITH marked AS (
    SELECT *, lag(arrival_ts) OVER (PARTITION BY station_id ORDER BY arrival_ts)
        >= arrival_ts - INTERVAL 5 MINUTE AS goes_on
    FROM feed_readings WHERE station_id IS NOT NULL AND volume > 6000
), sessions AS (
    SELECT *, max(if(goes_on, NULL, arrival_ts)) OVER (PARTITION BY station_id ORDER BY arrival_ts)
        AS first_ts
    FROM marked
)
SELECT station_id, first_ts, max(arrival_ts) AS last_ts, count(*) AS alerts,
    max(volume) AS peak_volume, (sum(volume) // count(*))::BIGINT AS avg_volume
FROM sessions
GROUP BY station_id, first_ts
