SELECT sum(volume)::BIGINT AS total_volume, count(*) AS records,
    total_volume // records AS avg_volume,
    '[STATS] Running Average Traffic : ' || avg_volume || ' vehicles/hour  (total processed: '
        || records || ' records)' AS message
FROM feed_readings
HAVING count(*) > 0
