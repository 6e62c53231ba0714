-- History lines whose untrimmed volume is an integer, as the reports read them.
SELECT line_id, file_id, station_id, uploaded_ts,
    if(regexp_full_match(raw[8][12:13], '\d\d'), raw[8][12:13], NULL) AS hour_label,
    raw[6] AS weather,
    volume
FROM history_fields
WHERE volume IS NOT NULL AND raw[9] = field[9]
