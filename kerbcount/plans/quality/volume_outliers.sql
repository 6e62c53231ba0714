WITH centred AS (
    SELECT *, median(volume) OVER w AS median_volume, mad(volume::DOUBLE) OVER w AS mad,
        count(*) OVER w AS n
    FROM station_hours WINDOW w AS (PARTITION BY station_id, hour_of_day, is_weekend)
)
SELECT station_id, hour_start, volume, median_volume, mad,
    if(volume > median_volume, 'high', 'low') AS direction
FROM centred
WHERE n >= 8 AND mad > 0 AND abs(volume - median_volume) > 5 * mad
