SELECT line_id, file_id, field[8] AS date_time, field[6] AS weather, volume
FROM history_fields
WHERE volume IS NOT NULL
