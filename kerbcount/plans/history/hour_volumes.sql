SELECT line_id, file_id, hour_label, volume FROM report_lines WHERE hour_label IS NOT NULL
