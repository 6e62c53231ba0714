SELECT line_id, file_id, weather, volume FROM report_lines
