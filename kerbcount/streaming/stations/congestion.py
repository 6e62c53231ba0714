"""Aggregate alerts into per-station sessions and detect congestion spreading upstream."""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import CONGESTION_THRESHOLD, truncated_mean
from kerbcount.operators.archive import road_links
from kerbcount.session import query_settings
from kerbcount.sources.tables import read_table
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.lines import station_alerts_and_ticks
from kerbcount.streaming.replay import Replay

SESSIONS = Output("congestion_sessions")
SPREAD = Output("congestion_spread")
RECENT_MINUTES = Output("congested_minutes", key=())

# Merge sessions before the shuffle, or every alert of a hot station would go to a single task.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_sessions(
    app: StreamApp,
    feed: DataFrame,
    gap: str = "5 minutes",
    threshold: int = CONGESTION_THRESHOLD,
) -> None:
    """Write each session once its station has had no alerts for longer than `gap`."""
    sessions = (
        station_alerts_and_ticks(feed, threshold)
        .groupBy("station_id", F.session_window("event_time", gap))
        .agg(
            F.min("arrival_ts").alias("first_ts"),
            F.max("arrival_ts").alias("last_ts"),
            F.count("volume").alias("alerts"),
            F.max("volume").alias("peak_volume"),
            truncated_mean("volume").alias("avg_volume"),
        )
    )
    with query_settings(app.spark, _LOCAL_SESSION_MERGE_CONF):
        app.write(SESSIONS, sessions.filter(F.col("alerts") > 0).drop("session_window"))


def start_spread(
    app: StreamApp,
    feed: DataFrame,
    stations: DataFrame,
    within_minutes: int = 10,
    threshold: int = CONGESTION_THRESHOLD,
) -> None:
    """Write each congested minute that closely follows one at the next station downstream.

    The streaming query only aggregates alerts by minute. Minutes finalized in a micro-batch are
    stored with the recent history and joined as a static table, so adaptive query execution (AQE)
    applies.
    """
    recent_table = app.table(RECENT_MINUTES)
    window_start = clock.to_micros(clock.from_event_time("window.start"))
    minute_peaks = (
        station_alerts_and_ticks(feed, threshold)
        .groupBy(F.window("event_time", "1 minute"), "station_id")
        .agg(F.max("volume").alias("peak"))
        .filter(F.col("peak").isNotNull())
        .select(
            "station_id",
            clock.floor_div(window_start, clock.MINUTE).alias("minute"),
            "peak",
        )
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        combined = batch.withColumn("is_new", F.lit(True))
        (min_minute,) = batch.agg(F.min("minute")).first()
        if version > 0:
            if min_minute is None:
                return
            history = recent_table.read(before=version).filter(
                f"minute >= {min_minute - within_minutes}"
            )
            combined = combined.unionByName(history.withColumn("is_new", F.lit(False)))
        recent_table.write(combined, version)
        app.store(
            SPREAD, find_spread(recent_table.read(), stations, within_minutes), version
        )

    app.each_batch(SPREAD.name, minute_peaks, process_batch, detach=True)


def find_spread(
    minute_peaks: DataFrame, stations: DataFrame, within_minutes: int
) -> DataFrame:
    """As-of join each new congested minute to the latest earlier one at the next station.

    Each minute is exploded into the later minutes it can match, up to its station's next congested
    minute. This allows an equi-join on station and minute, which avoids skew at junctions.
    Both joins are hinted as sort-merge. Their inputs grow with the network but look small as
    compressed files, so Spark would otherwise collect and broadcast them in every batch.
    """
    minute = F.col("minute")
    next_minute = F.lead("minute").over(
        Window.partitionBy("station_id").orderBy("minute")
    )
    downstream = minute_peaks.withColumn(
        "until", F.least(next_minute, minute + within_minutes)
    ).select(
        F.col("station_id").alias("next_station_id"),
        clock.from_micros(minute * clock.MINUTE).alias("next_minute_start"),
        F.col("peak").alias("next_peak_volume"),
        F.explode(F.sequence(minute + 1, "until")).alias("minute"),
    )
    upstream = minute_peaks.filter("is_new").join(
        road_links(stations).hint("merge"), "station_id"
    )
    return upstream.join(
        downstream.hint("merge"), ["next_station_id", "minute"]
    ).select(
        "station_id",
        clock.from_micros(minute * clock.MINUTE).alias("minute_start"),
        F.col("peak").alias("peak_volume"),
        *downstream.drop("minute").columns,
    )


def stream_congestion_sessions(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Merge a station's consecutive live alerts into sessions with start, end and peak volume."""
    return runner.run_feed(spark, data_dir, start_sessions, close_windows=True).read(
        SESSIONS
    )


def stream_congestion_spread(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Detect stations that are congested soon after the next station downstream."""
    start_query = functools.partial(
        start_spread, stations=read_table(spark, data_dir, "stations")
    )
    return runner.run_feed(spark, data_dir, start_query, close_windows=True).read(
        SPREAD
    )
