WITH past AS (
    SELECT station_id, hour_label, count(*) AS n, sum(volume) AS total
    FROM report_lines WHERE station_id IS NOT NULL AND hour_label IS NOT NULL GROUP BY 1, 2
), live AS (
    SELECT station_id, date_time[12:13] AS hour_label, count(*) AS n, sum(volume) AS total
    FROM feed_readings
    WHERE station_id IS NOT NULL AND regexp_full_match(date_time[12:13], '\d\d') GROUP BY 1, 2
)
SELECT station_id, hour_label,
    coalesce(past.n, 0) AS history_records, coalesce(live.n, 0) AS live_records,
    (past.total // past.n)::BIGINT AS history_avg, (live.total // live.n)::BIGINT AS live_avg,
    ((coalesce(past.total, 0) + coalesce(live.total, 0))
        // (history_records + live_records))::BIGINT AS combined_avg
FROM past FULL JOIN live USING (station_id, hour_label)
