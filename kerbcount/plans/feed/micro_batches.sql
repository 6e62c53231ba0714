SELECT batch_end, count(*) AS batch_records, sum(volume)::BIGINT AS batch_volume
FROM feed_readings
GROUP BY batch_end
