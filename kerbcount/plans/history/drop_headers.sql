SELECT line_id, file_id, value FROM history_lines WHERE value NOT LIKE 'holiday%'
