WITH known AS (
    SELECT unnest(['Clear', 'Clouds', 'Drizzle', 'Fog', 'Haze', 'Mist', 'Rain', 'Smoke', 'Snow',
        'Squall', 'Thunderstorm']) AS name
), trimmed AS (
    SELECT *, regexp_replace(weather_main, '^[\x00-\x20\xA0]+|[\x00-\x20\xA0]+$', '', 'g') AS bare
    FROM readings WHERE traffic_volume IS NOT NULL
)
SELECT coalesce(name, if(bare <> '', 'Other', 'Missing')) AS weather,
    count(DISTINCT weather_main) AS spellings, count(*) AS records,
    (sum(traffic_volume) // count(*))::BIGINT AS avg_volume
FROM trimmed LEFT JOIN known ON lower(name) = lower(bare) AND strlen(name) = strlen(bare)
GROUP BY 1
