WITH judged AS (
    SELECT *, if(rtrim(line, ',') = '', 0, len(string_split(rtrim(line, ','), ','))) AS n
    FROM manual_fields WHERE line <> '' AND line NOT LIKE '#%'
)
SELECT entry_id, line,
    CASE WHEN n < 3 THEN 'Expected 3 comma-separated fields, got ' || n || ' in: ' || line
         WHEN volume IS NULL THEN 'traffic_volume must be an integer, got: "' || field[3] || '"'
    END AS error
FROM judged
