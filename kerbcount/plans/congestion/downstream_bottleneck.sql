WITH RECURSIVE route AS (
    SELECT station_id, station_id AS stop, next_station_id, [station_id] AS visited FROM stations
    UNION ALL
    SELECT r.station_id, s.station_id, s.next_station_id, list_append(visited, s.station_id)
    FROM route r JOIN stations s ON s.station_id = r.next_station_id
    WHERE NOT list_contains(visited, s.station_id)
), scores AS (
    SELECT station_id AS stop, count(*) AS score FROM station_hours WHERE volume > 6000 GROUP BY 1
)
SELECT station_id, count(*) OVER (PARTITION BY station_id) AS route_stations,
    stop AS bottleneck_station_id, len(visited) - 1 AS hops, coalesce(score, 0) AS congested_hours
FROM route LEFT JOIN scores USING (stop)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY congested_hours DESC, hops) = 1
