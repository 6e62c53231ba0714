SELECT line_id, station_id, field[8] || ',' || field[6] || ',' || volume AS wire
FROM history_fields
WHERE volume IS NOT NULL
