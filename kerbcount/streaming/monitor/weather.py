"""Aggregate volume per weather condition over a sliding window of arrival time."""

import functools
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.messages import WINDOW_HEADING_FORMAT, window_message
from kerbcount.operators.feed import BATCH_SECONDS
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.lines import readings_and_ticks
from kerbcount.streaming.replay import Replay

WINDOW_SECONDS = 30

WEATHER_TOTALS = Output("weather_totals")
DOMINANT_WEATHER = Output("dominant_weather")


def window_totals(
    feed: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Return `total_volume` per `window_end` and `weather`. Sensor timestamps are ignored.

    All rows of a window are emitted together, once the watermark passes its end. Readings are
    pre-aggregated into panes, so only the partial sums are copied into the overlapping windows.
    """
    duration = f"{window_seconds} seconds"
    slide = f"{slide_seconds} seconds"
    pane = F.window("event_time", f"{math.gcd(window_seconds, slide_seconds)} seconds")
    return (
        readings_and_ticks(feed)
        .groupBy(pane.alias("pane"), "weather")
        .agg(F.sum("volume").alias("volume"))
        .groupBy(F.window(F.window_time("pane"), duration, slide), "weather")
        .agg(F.sum("volume").alias("total_volume"))
        .filter(F.col("total_volume").isNotNull())
        .select(
            clock.from_event_time("window.end").alias("window_end"),
            "weather",
            "total_volume",
        )
    )


def start_weather_totals(
    app: StreamApp,
    feed: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = BATCH_SECONDS,
) -> None:
    """Store and emit the totals of every non-empty window."""
    format_messages = functools.partial(weather_messages, window_seconds=window_seconds)
    totals = window_totals(feed, window_seconds, slide_seconds)
    app.write(WEATHER_TOTALS, totals, messages=format_messages, detach=True)


def weather_messages(
    totals: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Format each window as a heading followed by one line per weather condition."""
    is_first = (
        F.row_number().over(Window.partitionBy("window_end").orderBy("weather")) == 1
    )
    heading = F.when(is_first, WINDOW_HEADING_FORMAT % window_seconds)
    # Range partitioning collects sample rows for every partition, so use only one per core.
    num_partitions = totals.sparkSession.sparkContext.defaultParallelism
    return (
        totals.repartitionByRange(num_partitions, "window_end")
        .withColumn("message", F.concat_ws("\n", heading, window_message()))
        .sortWithinPartitions("window_end", "weather")
        .select("message")
    )


def start_dominant_weather(app: StreamApp, feed: DataFrame) -> None:
    """Store the weather with the largest total in each window, breaking ties alphabetically."""
    app.write(DOMINANT_WEATHER, window_totals(feed), finish=_pick_dominant, detach=True)


def _pick_dominant(totals: DataFrame) -> DataFrame:
    return totals.groupBy("window_end").agg(
        F.min_by("weather", F.struct(-F.col("total_volume"), "weather")).alias(
            "weather"
        ),
        F.max("total_volume").alias("weather_volume"),
        F.sum("total_volume").alias("window_volume"),
        F.count("*").alias("weathers"),
    )


def weather_window_totals(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Sum the live volume per weather over the last 30 seconds, every 5 seconds."""
    app = runner.run_feed(spark, data_dir, start_weather_totals, close_windows=True)
    return app.read(WEATHER_TOTALS).withColumn("message", window_message())


def dominant_weather(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Return the weather with the highest live traffic volume in each sliding 30-second window."""
    app = runner.run_feed(spark, data_dir, start_dominant_weather, close_windows=True)
    return app.read(DOMINANT_WEATHER)
