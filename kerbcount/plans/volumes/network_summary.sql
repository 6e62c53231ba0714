SELECT CASE grouping(district, road) WHEN 0 THEN 'road' WHEN 1 THEN 'district' ELSE 'network' END
        AS grain,
    district, road, count(DISTINCT station_id) AS station_count, count(*) AS hours,
    count(*) FILTER (volume > 6000) AS congested_hours,
    (sum(volume) // count(*))::BIGINT AS avg_volume,
    sum(volume) FILTER (lanes > 0) / sum(lanes) FILTER (lanes > 0) AS volume_per_lane
FROM station_hours LEFT JOIN stations USING (station_id)
GROUP BY ROLLUP (district, road)
HAVING count(*) > 0
