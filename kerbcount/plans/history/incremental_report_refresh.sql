WITH months AS (
    SELECT DISTINCT date_trunc('month', uploaded_ts)::DATE AS upload_month FROM history_lines
), labelled AS (
    SELECT uploaded_ts, 'hourly' AS report, hour_label AS label, volume
    FROM report_lines WHERE hour_label IS NOT NULL
    UNION ALL
    SELECT uploaded_ts, 'weather', weather, volume FROM report_lines
)
SELECT upload_month, report, label, count(*) AS records, sum(volume)::BIGINT AS total_volume,
    (sum(volume) // count(*))::BIGINT AS avg_volume
FROM months JOIN labelled ON uploaded_ts < upload_month + INTERVAL 1 MONTH
GROUP BY upload_month, report, label
