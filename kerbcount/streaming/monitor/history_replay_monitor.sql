WITH sent AS (
    SELECT line_id, time_bucket(INTERVAL 5 SECOND, uploaded_ts) + INTERVAL 5 SECOND AS batch_end,
        field[6] AS weather, volume
    FROM history_fields WHERE volume IS NOT NULL
)
SELECT 'alert' AS kind, batch_end, line_id, weather, volume::BIGINT AS volume,
    NULL::BIGINT AS records
FROM sent WHERE volume > 6000
UNION ALL
SELECT 'average', batch_end, NULL, NULL, (sum(sum(volume)) OVER w // sum(count(*)) OVER w)::BIGINT,
    sum(count(*)) OVER w::BIGINT
FROM sent GROUP BY batch_end WINDOW w AS (ORDER BY batch_end)
UNION ALL
SELECT 'window', batch_end + k * INTERVAL 5 SECOND, NULL, weather, sum(volume)::BIGINT, NULL
FROM (SELECT *, unnest(range(6)) AS k FROM sent) GROUP BY 2, 4
