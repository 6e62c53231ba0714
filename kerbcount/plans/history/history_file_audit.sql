SELECT l.file_id, count(*) AS total_lines, count(*) - count(f.line_id) AS headers,
    count(r.hour_label) AS hour_lines, count(r.line_id) AS weather_lines,
    count(f.volume) AS replay_lines, count(f.line_id) - count(f.volume) AS unusable_lines
FROM history_lines l
LEFT JOIN history_fields f ON f.line_id = l.line_id
LEFT JOIN report_lines r ON r.line_id = l.line_id
GROUP BY l.file_id
