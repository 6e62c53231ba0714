SELECT threshold::INTEGER AS threshold, count(volume) AS alerts,
    count(DISTINCT station_id) AS station_count,
    count(DISTINCT (station_id, date_time::DATE)) FILTER (volume IS NOT NULL) AS station_days
FROM generate_series(4000, 8000, 250) candidates(threshold)
LEFT JOIN station_counts ON volume > threshold
GROUP BY threshold
