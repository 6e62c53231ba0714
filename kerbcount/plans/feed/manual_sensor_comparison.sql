SELECT entry_id, m.station_id, m.volume AS manual_volume, line_id, s.volume AS sensor_volume,
    m.volume::BIGINT - s.volume AS difference
FROM manual_fields m
LEFT JOIN feed_readings s ON s.station_id = m.station_id
    AND s.arrival_ts BETWEEN m.arrival_ts - INTERVAL 10 MINUTE AND m.arrival_ts
WHERE m.volume IS NOT NULL AND m.line NOT LIKE '#%'
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY s.arrival_ts DESC, line_id DESC) = 1
