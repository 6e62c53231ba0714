SELECT line_id, station_id, field[1] AS holiday,
    if(regexp_full_match(field[2], '[+-]?\d+(\.\d+)?'), field[2], NULL)::DOUBLE AS temp,
    if(regexp_full_match(field[3], '[+-]?\d+(\.\d+)?'), field[3], NULL)::DOUBLE AS rain_1h,
    if(regexp_full_match(field[4], '[+-]?\d+(\.\d+)?'), field[4], NULL)::DOUBLE AS snow_1h,
    if(regexp_full_match(field[5], '[+-]?\d+'), try_cast(field[5] AS INTEGER), NULL) AS clouds_all,
    field[6] AS weather_main, field[7] AS weather_description, field[8] AS date_time,
    volume AS traffic_volume, observed_ts
FROM history_fields
WHERE volume IS NOT NULL
