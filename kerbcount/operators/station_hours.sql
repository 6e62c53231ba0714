-- The truncated mean volume per station and dated clock hour.
SELECT station_id, date_trunc('hour', date_time) AS hour_start, hour_of_day, weekday, is_weekend,
    (sum(volume) // count(*))::BIGINT AS volume
FROM station_counts
GROUP BY 1, 2, 3, 4, 5
