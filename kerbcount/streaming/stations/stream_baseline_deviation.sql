WITH baselines AS (
    SELECT station_id, hour_of_day, is_weekend, (sum(volume) // count(*))::BIGINT AS baseline
    FROM station_counts GROUP BY 1, 2, 3
)
SELECT line_id, r.station_id, arrival_ts, volume, baseline,
    if(volume > baseline, 'high', 'low') AS direction
FROM feed_readings r
JOIN baselines b ON b.station_id = r.station_id AND hour_of_day = hour(arrival_ts)
    AND is_weekend = (isodow(arrival_ts) >= 6)
WHERE baseline > 0 AND 2 * volume::BIGINT NOT BETWEEN baseline AND 3 * baseline
