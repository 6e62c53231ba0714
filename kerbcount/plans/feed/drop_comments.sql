SELECT line_id, station_id, line AS value FROM feed_fields WHERE line <> '' AND line NOT LIKE '#%'
