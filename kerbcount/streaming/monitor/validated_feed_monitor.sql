WITH merged AS (
    SELECT batch_end, line, volume FROM feed_fields
    UNION ALL
    SELECT batch_end, line, volume FROM manual_fields
), judged AS (
    SELECT batch_end, line IS NULL OR line = '' OR line LIKE '#%' AS is_skipped,
        if(is_skipped, NULL, volume) AS counted
    FROM merged
)
SELECT batch_end, count(*) FILTER (is_skipped) AS skipped, count(counted) AS accepted,
    count(*) - skipped - accepted AS rejected, count(*) FILTER (counted > 6000) AS alerts,
    sum(count(counted)) OVER (ORDER BY batch_end)::BIGINT AS records,
    (sum(sum(counted)) OVER (ORDER BY batch_end) // nullif(records, 0))::BIGINT AS avg_volume
FROM judged
GROUP BY batch_end
