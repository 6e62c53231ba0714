WITH offsets AS (
    SELECT *, epoch_us(sensor_ts) - epoch_us(date_trunc('second', arrival_ts)) AS ahead,
        quantile_disc(ahead // 1000000, 0.5) OVER (PARTITION BY station_id) AS offset_seconds
    FROM feed_readings WHERE station_id IS NOT NULL
), shifted AS (
    SELECT *, epoch_us(sensor_ts) - offset_seconds * 1000000 AS micros,
        abs(micros - epoch_us(arrival_ts)) <= 86400000000 AS is_credible
    FROM offsets
)
SELECT line_id, station_id, volume, offset_seconds,
    if(is_credible, make_timestamp(micros), arrival_ts) AS corrected_ts,
    if(is_credible, 'sensor', 'arrival') AS time_source
FROM shifted
