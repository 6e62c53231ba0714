-- History lines other than headers, with their fields as written (raw) and trimmed (field).
SELECT *,
    string_split(value, ',') AS raw,
    [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN string_split(value, ',')]
        AS field,
    if(regexp_full_match(field[9], '[+-]?\d+'), try_cast(field[9] AS INTEGER), NULL) AS volume,
    if(regexp_full_match(field[8], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           AND field[8] >= '0001',
       try_cast(field[8] AS TIMESTAMP), NULL) AS observed_ts
FROM history_lines
WHERE NOT starts_with(value, 'holiday')
