"""Per-station breakdowns of the history report metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions.measures import truncated_mean
from kerbcount.functions.text import with_pushdown_barrier, hour_label
from kerbcount.operators.archive import drop_null_rows
from kerbcount.operators.averages import average_by, find_extremes
from kerbcount.operators.feed import parse_wire
from kerbcount.operators.history import hour_volumes, weather_volumes
from kerbcount.sources.tables import read_table


def hourly_profiles(lines: DataFrame) -> DataFrame:
    """Compute average volume per station and hour of day, flagging the peak and lowest hours.

    Both flags break ties by the earliest hour.
    """
    averages = average_by(
        hour_volumes(drop_null_rows(lines, "station_id")), "station_id", "hour_label"
    )
    station_window = Window.partitionBy("station_id")
    hour = F.col("hour_label")
    average = F.col("avg_volume")
    return averages.withColumns(
        {
            "is_peak": hour
            == F.min_by(hour, F.struct(-average, hour)).over(station_window),
            "is_lowest": hour
            == F.min_by(hour, F.struct(average, hour)).over(station_window),
        }
    )


def weather_extremes_by_station(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the weather conditions with the highest and lowest average volume per station."""
    averages = average_by(
        weather_volumes(drop_null_rows(lines, "station_id")), "station_id", "weather"
    )
    extremes = find_extremes(averages, "weather", within=["station_id"])
    return extremes.join(stations, "station_id", "left").select(
        "station_id",
        "station_name",
        F.col("keys").alias("weathers"),
        F.col("highest").alias("highest_weather"),
        "highest_avg",
        F.col("lowest").alias("lowest_weather"),
        "lowest_avg",
    )


def combine_history_and_feed(
    history_lines: DataFrame, feed_lines: DataFrame
) -> DataFrame:
    """Compute average volume per station and hour of day for history, the feed and both combined.

    The two sources are unioned and aggregated once to avoid a join.
    """
    keys = ["station_id", "hour_label"]
    history_volumes = hour_volumes(history_lines).select(
        *keys, F.col("volume").alias("past")
    )
    feed_volumes = parse_wire(feed_lines).select(
        "station_id",
        with_pushdown_barrier(hour_label("date_time")).alias("hour_label"),
        F.col("volume").alias("live"),
    )
    combined = drop_null_rows(
        history_volumes.unionByName(feed_volumes, allowMissingColumns=True), *keys
    )
    return combined.groupBy(*keys).agg(
        F.count("past").alias("history_records"),
        F.count("live").alias("live_records"),
        truncated_mean("past").alias("history_avg"),
        truncated_mean("live").alias("live_avg"),
        truncated_mean(F.coalesce("past", "live")).alias("combined_avg"),
    )


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's average volume per hour of day, with its peak and lowest hour."""
    return hourly_profiles(read_table(spark, data_dir, "history_lines"))


def station_weather_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather conditions with the highest and lowest average volume per station."""
    lines = read_table(spark, data_dir, "history_lines")
    return weather_extremes_by_station(lines, read_table(spark, data_dir, "stations"))


def combined_hourly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly averages from history and the stored feed, side by side."""
    history_lines = read_table(spark, data_dir, "history_lines")
    return combine_history_and_feed(
        history_lines, read_table(spark, data_dir, "feed_lines")
    )
