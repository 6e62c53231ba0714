WITH averages AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, arrival_ts) AS period_start, station_id,
        count(*) AS records, (sum(volume) // count(*))::BIGINT AS avg_volume
    FROM feed_readings WHERE station_id IS NOT NULL GROUP BY 1, 2
)
SELECT period_start,
    row_number() OVER (PARTITION BY period_start ORDER BY avg_volume DESC, station_id)::INTEGER
        AS place,
    station_id, station_name, records, avg_volume
FROM averages LEFT JOIN stations USING (station_id)
QUALIFY place <= 10
