SELECT batch_end, count(*) AS batch_records, sum(volume)::BIGINT AS batch_volume,
    sum(count(*)) OVER (ORDER BY batch_end)::BIGINT AS records,
    sum(sum(volume)) OVER (ORDER BY batch_end)::BIGINT AS total_volume,
    total_volume // records AS avg_volume
FROM feed_readings
GROUP BY batch_end
