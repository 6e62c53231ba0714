WITH months AS (
    SELECT station_id, date_trunc('month', hour_start)::DATE AS count_month, count(*) AS hours,
        count(*) FILTER (volume > 6000) AS congested_hours,
        sum(volume - 6000) FILTER (volume > 6000)::BIGINT AS excess_volume
    FROM station_hours GROUP BY 1, 2
)
SELECT district, count_month,
    row_number() OVER (PARTITION BY district, count_month
        ORDER BY congested_hours DESC, excess_volume DESC, station_id)::INTEGER AS place,
    station_id, station_name, hours, congested_hours, excess_volume
FROM months LEFT JOIN stations USING (station_id)
WHERE congested_hours > 0
QUALIFY place <= 5
