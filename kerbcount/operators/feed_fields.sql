-- Every feed line with its trimmed text and fields. Only readings have a volume.
SELECT *,
    regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line,
    [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN string_split(value, ',')]
        AS field,
    if(regexp_full_match(field[3], '[+-]?\d+'), try_cast(field[3] AS INTEGER), NULL) AS volume,
    time_bucket(INTERVAL 5 SECOND, arrival_ts) + INTERVAL 5 SECOND AS batch_end
FROM feed_lines
