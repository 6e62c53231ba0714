SELECT station_id, arrival_ts AS last_seen_ts,
    lead(arrival_ts) OVER (PARTITION BY station_id ORDER BY arrival_ts) AS resumed_ts
FROM (SELECT DISTINCT station_id, arrival_ts FROM feed_lines WHERE station_id IS NOT NULL)
QUALIFY coalesce(resumed_ts, (SELECT max(arrival_ts) FROM feed_lines))
    > last_seen_ts + INTERVAL 10 MINUTE
