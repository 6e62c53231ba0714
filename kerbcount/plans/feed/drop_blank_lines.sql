SELECT line_id, station_id, value FROM feed_fields WHERE line <> ''
