"""Aggregate the feed into hourly station history by sensor timestamp.

A sensor's clock can be years off, so it must never drive a watermark: one faulty station would make
all others late. Each sensor timestamp is compared with the reading's arrival time instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import truncated_mean
from kerbcount.functions.text import with_pushdown_barrier, to_timestamp
from kerbcount.session import ROCKSDB_STATE_CONF, query_settings
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.lines import station_readings
from kerbcount.streaming.replay import Replay

MAX_CLOCK_OFFSET = 10 * clock.MINUTE
TIMINGS = ("on_time", "late", "early")

HOURS = Output("sensor_hours", key=("station_id", "hour_start"))
MISTIMED_READINGS = Output("mistimed_readings")


def start_sensor_hours(
    app: StreamApp, feed: DataFrame, max_offset: int = MAX_CLOCK_OFFSET
) -> None:
    """Aggregate by station and sensor hour, and store late and early readings separately.

    Every batch upserts the hours that it changed. A reading that is years late still counts in its
    own hour, so the state is never evicted and is kept in RocksDB.
    """
    clock_offset = clock.to_micros("sensor_ts") - clock.to_micros("arrival_ts")
    timing = (
        F.when(F.abs(clock_offset) <= max_offset, "on_time")
        .when(clock_offset < 0, "late")
        .when(clock_offset > 0, "early")
    )
    readings = (
        station_readings(feed)
        .withColumn(
            "sensor_ts", with_pushdown_barrier(to_timestamp(F.col("date_time")))
        )
        .filter(F.col("sensor_ts").isNotNull())
        .withColumn("timing", timing)
    )
    is_on_time = F.col("timing") == "on_time"
    columns = [
        "line_id",
        "station_id",
        "arrival_ts",
        "sensor_ts",
        "weather",
        "volume",
        "timing",
    ]
    app.write(MISTIMED_READINGS, readings.filter(~is_on_time).select(*columns))

    hour_start = clock.hour_start(clock.hour_number("sensor_ts")).alias("hour_start")
    hourly_stats = readings.groupBy("station_id", hour_start).agg(
        *[F.count_if(F.col("timing") == name).alias(name) for name in TIMINGS],
        truncated_mean(F.when(is_on_time, F.col("volume"))).alias("avg_volume"),
    )
    with query_settings(app.spark, ROCKSDB_STATE_CONF):
        app.write(HOURS, hourly_stats)


def stream_event_time_hourly(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Build hourly station history from the feed, counting late and early readings separately."""
    return runner.run_feed(spark, data_dir, start_sensor_hours).read(HOURS)
