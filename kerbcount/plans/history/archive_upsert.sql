WITH archived AS (
    SELECT station_id, date_time, weather_main AS weather, max(volume) AS volume
    FROM station_counts WHERE weather_main IS NOT NULL GROUP BY 1, 2, 3
), uploaded AS (
    SELECT station_id, observed_ts AS date_time, field[6] AS weather,
        last(volume ORDER BY uploaded_ts, line_id) AS volume
    FROM history_fields
    WHERE station_id IS NOT NULL AND observed_ts IS NOT NULL AND volume IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT station_id, date_time, weather, coalesce(u.volume, a.volume) AS volume,
    CASE WHEN u.volume IS NULL THEN 'kept' WHEN a.volume IS NULL THEN 'inserted'
         WHEN a.volume = u.volume THEN 'unchanged' ELSE 'updated' END AS outcome
FROM archived a FULL JOIN uploaded u USING (station_id, date_time, weather)
