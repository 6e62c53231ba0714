-- Padding counts UTF-16 units, so a character beyond U+FFFF takes two places.
WITH alerts AS (
    SELECT *, '+' || repeat('-', 38) || '+' AS rule,
        [x || repeat(' ', 26 - length(regexp_replace(x, '[^\x00-\x{FFFF}]', '..', 'g')))
            FOR x IN [date_time, weather, volume::VARCHAR]] AS padded
    FROM feed_readings WHERE volume > 6000
)
SELECT line_id, station_id, date_time, weather, volume,
    concat_ws(chr(10), rule, '|       ** CONGESTION ALERT **         |', rule,
        '|  Time    : ' || padded[1] || '|',
        '|  Weather : ' || padded[2] || '|',
        '|  Volume  : ' || padded[3] || '|', rule) AS message
FROM alerts
