-- The level is never above the largest earlier volume, which rules most readings out cheaply.
WITH numbered AS (
    SELECT *, row_number() OVER w AS n, max(volume) OVER w AS highest
    FROM feed_readings WHERE station_id IS NOT NULL AND volume BETWEEN 0 AND 20000
    WINDOW w AS (PARTITION BY station_id ORDER BY arrival_ts, line_id)
), series AS (
    SELECT station_id, list(volume::DOUBLE ORDER BY n) AS volumes FROM numbered GROUP BY station_id
), levels AS (
    SELECT *,
        list_reduce(volumes[1:n - 1], lambda level, v: 0.75 * level + 0.25 * v) AS level_before
    FROM (SELECT * FROM numbered WHERE volume < highest / 2) JOIN series USING (station_id)
)
SELECT line_id, station_id, arrival_ts, volume, level_before
FROM levels
WHERE level_before >= 1000 AND volume < level_before / 2
