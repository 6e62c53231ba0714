WITH RECURSIVE cells AS (
    SELECT row_number() OVER (ORDER BY hour_start, station_id) AS id, *
    FROM station_hours LEFT JOIN stations USING (station_id) WHERE volume > 6000
), one_way AS (
    SELECT a.id AS a, b.id AS b FROM cells a
    JOIN cells b ON b.station_id = a.station_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
    UNION
    SELECT a.id, b.id FROM cells a
    JOIN cells b ON b.station_id = a.next_station_id AND b.hour_start = a.hour_start
), touching AS (
    SELECT a, b FROM one_way UNION SELECT b, a FROM one_way
), reach AS (
    SELECT id, id AS other FROM cells
    UNION
    SELECT id, b FROM reach JOIN touching ON a = other
)
SELECT first(station_id ORDER BY id) AS origin_station_id, min(hour_start) AS cluster_start,
    max(hour_start) + INTERVAL 1 HOUR AS cluster_end, count(*) AS cells,
    count(DISTINCT station_id) AS station_count, max(volume) AS peak_volume
FROM cells JOIN (SELECT id, min(other) AS cluster FROM reach GROUP BY id) USING (id)
GROUP BY cluster
