-- The readings of the feed, with the sensor's own time where that is a real one.
SELECT line_id, station_id, arrival_ts, batch_end, field[1] AS date_time, field[2] AS weather,
    volume,
    if(regexp_full_match(field[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           AND field[1] >= '0001',
       try_cast(field[1] AS TIMESTAMP), NULL) AS sensor_ts
FROM feed_fields
WHERE volume IS NOT NULL
