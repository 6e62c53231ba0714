"""Track each station's current status and the top stations by volume and alert count."""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import (
    CONGESTION_THRESHOLD,
    is_congested,
    truncated_mean,
)
from kerbcount.operators.averages import average_by
from kerbcount.operators.feed import congested
from kerbcount.sources.tables import read_table
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.lines import readings_and_ticks, station_readings
from kerbcount.streaming.replay import Replay

# A station with at least this share of all alerts is a heavy hitter. The sketch size keeps each
# station's count error below 0.03 percent of all alerts, regardless of the number of stations.
HEAVY_HITTER_SHARE = 0.0015
SKETCH_COUNTERS = 10_000

STATUS = Output("station_status", key=("station_id",))
LEADERBOARD = Output("busiest_stations")
TOP_ALERTING = Output("top_alerting_stations", key=())


def start_status(
    app: StreamApp, feed: DataFrame, threshold: int = CONGESTION_THRESHOLD
) -> None:
    """Upsert the latest reading and running totals for the stations in each batch."""
    latest = F.max(F.struct("arrival_ts", "line_id", "weather", "volume"))
    status = (
        station_readings(feed)
        .groupBy("station_id")
        .agg(
            latest["arrival_ts"].alias("last_arrival_ts"),
            latest["weather"].alias("last_weather"),
            latest["volume"].alias("last_volume"),
            (latest["volume"] > threshold).alias("is_congested"),
            F.count("volume").alias("records"),
            F.count_if(is_congested(threshold=threshold)).alias("alerts"),
            truncated_mean("volume").alias("avg_volume"),
        )
    )
    app.write(STATUS, status)


def start_leaderboard(
    app: StreamApp,
    feed: DataFrame,
    stations: DataFrame,
    places: int = 10,
    period: str = "5 minutes",
) -> None:
    """Write the top stations by mean volume when each window closes."""
    readings = readings_and_ticks(feed, F.col("station_id").isNotNull())
    averages = average_by(readings, F.window("event_time", period), "station_id")
    rank_window = Window.partitionBy("window").orderBy(
        F.desc("avg_volume"), "station_id"
    )
    # A broadcast join would collect the whole stations table in every batch to look up a few names.
    station_lookup = stations.hint("merge")

    def rank_stations(batch: DataFrame) -> DataFrame:
        ranked = batch.withColumn("place", F.row_number().over(rank_window))
        enriched = ranked.filter(F.col("place") <= places).join(
            station_lookup, "station_id", "left"
        )
        period_start = clock.from_event_time("window.start").alias("period_start")
        return enriched.select(
            period_start, "place", "station_id", "station_name", "records", "avg_volume"
        )

    app.write(
        LEADERBOARD,
        averages.filter(F.col("records") > 0),
        finish=rank_stations,
        detach=True,
    )


def start_top_alerting(
    app: StreamApp, feed: DataFrame, threshold: int = CONGESTION_THRESHOLD
) -> None:
    """Track the stations with the most alerts in a fixed-size frequent-items sketch."""
    top_k = F.call_function(
        "approx_top_k",
        "station_id",
        F.lit(int(1 / HEAVY_HITTER_SHARE) + 1),
        F.lit(SKETCH_COUNTERS),
    )
    alerts = congested(station_readings(feed), threshold)
    summary = alerts.agg(top_k.alias("leaders"), F.count("*").alias("total_alerts"))
    app.write(TOP_ALERTING, summary)


def read_top_alerting(app: StreamApp) -> DataFrame:
    """Return heavy-hitter stations with their `estimated_alerts` and the exact `total_alerts`."""
    top_k = F.inline("leaders").alias("station_id", "estimated_alerts")
    stations = app.read(TOP_ALERTING).select(top_k, "total_alerts")
    return stations.filter(
        F.col("estimated_alerts") >= HEAVY_HITTER_SHARE * F.col("total_alerts")
    )


def stream_station_status(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Maintain a table of each station's latest reading, running average and alert count."""
    return runner.run_feed(spark, data_dir, start_status).read(STATUS)


def stream_busiest_stations(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Maintain a leaderboard of the ten busiest stations per five-minute window."""
    start_query = functools.partial(
        start_leaderboard, stations=read_table(spark, data_dir, "stations")
    )
    return runner.run_feed(spark, data_dir, start_query, close_windows=True).read(
        LEADERBOARD
    )


def approx_top_alerting_stations(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Estimate which stations account for at least `HEAVY_HITTER_SHARE` of all live alerts."""
    return read_top_alerting(runner.run_feed(spark, data_dir, start_top_alerting))
