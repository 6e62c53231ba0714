"""Streaming jobs on the sensor feed.

A *feed* is a streaming DataFrame with `line_id`, `station_id`, `arrival_ts` and the raw line in
`value`, plus the watermarked `event_time` (see `clock.to_event_time`) and `is_tick`. A tick is a
heartbeat row that advances event time, so windows close and outages are detected on an idle feed.

Each analysis has a `start(app, feed)` function that starts its queries in a `StreamApp`, and a job
function taking `(spark, data_dir, runner)` that runs those queries and returns their output.
The default runner replays the stored feed; `live.Follow` runs the same job on a live feed.
"""
