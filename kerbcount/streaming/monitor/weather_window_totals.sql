-- Padding counts UTF-16 units, so a character beyond U+FFFF takes two places.
SELECT batch_end + k * INTERVAL 5 SECOND AS window_end, weather,
    sum(volume)::BIGINT AS total_volume,
    '  ' || weather
        || repeat(' ', 20 - length(regexp_replace(weather, '[^\x00-\x{FFFF}]', '..', 'g')))
        || ' -> ' || total_volume || ' vehicles' AS message
FROM (SELECT *, unnest(range(6)) AS k FROM feed_readings)
GROUP BY 1, 2
