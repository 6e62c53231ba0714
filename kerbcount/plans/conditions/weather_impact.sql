WITH compared AS (
    SELECT *, avg(volume) OVER (PARTITION BY station_id, hour_of_day, is_weekend) AS expected
    FROM station_counts
)
SELECT weather_main AS weather, count(*) AS records, sum(volume)::BIGINT AS observed_volume,
    sum(expected) AS expected_volume,
    CASE WHEN expected_volume > 0 THEN observed_volume / expected_volume END AS ratio
FROM compared
GROUP BY weather_main
