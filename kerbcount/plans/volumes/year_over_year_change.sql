SELECT a.station_id, date_trunc('month', a.hour_start)::DATE AS count_month, count(*) AS pairs,
    sum(a.volume)::BIGINT AS volume, sum(b.volume)::BIGINT AS previous_volume,
    CASE WHEN sum(b.volume) > 0 THEN sum(a.volume) / sum(b.volume) END AS ratio
FROM station_hours a
JOIN station_hours b ON b.station_id = a.station_id
    AND b.hour_start = a.hour_start - INTERVAL 364 DAY
GROUP BY 1, 2
