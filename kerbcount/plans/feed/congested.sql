SELECT line_id, station_id, date_time, weather, volume FROM feed_readings WHERE volume > 6000
