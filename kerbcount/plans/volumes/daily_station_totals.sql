SELECT station_id, hour_start::DATE AS count_date, count(*) AS hours,
    sum(volume)::BIGINT AS total_volume,
    first(hour_of_day ORDER BY volume DESC, hour_of_day) AS peak_hour, max(volume) AS peak_volume,
    count(*) FILTER (volume > 6000) AS congested_hours
FROM station_hours
GROUP BY 1, 2
