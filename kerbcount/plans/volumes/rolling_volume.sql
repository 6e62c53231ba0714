SELECT station_id, hour_start, volume,
    count(*) OVER one_day AS hours_24, (sum(volume) OVER one_day // hours_24)::BIGINT AS avg_24,
    max(volume) OVER one_day AS max_24,
    count(*) OVER one_week AS hours_168, (sum(volume) OVER one_week // hours_168)::BIGINT AS avg_168
FROM station_hours
WINDOW one_day AS (PARTITION BY station_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING),
    one_week AS (PARTITION BY station_id ORDER BY hour_start RANGE INTERVAL 167 HOUR PRECEDING)
