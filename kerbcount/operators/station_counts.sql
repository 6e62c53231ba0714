-- Archived readings that have a station, a time and a volume.
SELECT *, traffic_volume AS volume, hour(date_time)::INTEGER AS hour_of_day,
    isodow(date_time)::INTEGER AS weekday, isodow(date_time) >= 6 AS is_weekend
FROM readings
WHERE station_id IS NOT NULL AND date_time IS NOT NULL AND traffic_volume IS NOT NULL
