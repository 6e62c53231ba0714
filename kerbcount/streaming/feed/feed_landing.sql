SELECT line_id, station_id, arrival_ts, date_time, weather, volume FROM feed_readings
