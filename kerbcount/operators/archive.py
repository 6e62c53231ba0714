"""Transform the raw archive of readings into regular hourly time series.

Most analyses start from *station-hours*: one volume per station, date and hour. This step uses
map-side partial aggregation and yields at most 8,784 rows per station per year, regardless of
reporting frequency. Downstream windows partitioned by station are therefore safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import truncated_mean

# Grouping keys for comparable traffic: same station, day type and hour of day.
SLOT_KEYS = ("station_id", "is_weekend", "hour_of_day")


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def select_volume_readings(readings: DataFrame) -> DataFrame:
    """Select readings with a volume, renamed to `volume`, and add their nullable `hour` number."""
    measured = drop_null_rows(readings, "traffic_volume").withColumnRenamed(
        "traffic_volume", "volume"
    )
    return measured.withColumn("hour", clock.hour_number("date_time"))


def station_counts(readings: DataFrame) -> DataFrame:
    """Apply `select_volume_readings` to readings that have a station and a timestamp."""
    return select_volume_readings(drop_null_rows(readings, "station_id", "date_time"))


def station_hours(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the truncated mean `volume` and any extra aggregates per `station_id` and `hour`."""
    grouped = station_counts(readings).groupBy("station_id", "hour")
    return grouped.agg(truncated_mean("volume").alias("volume"), *extra_aggs)


def with_slot(df: DataFrame) -> DataFrame:
    """Derive `is_weekend` and `hour_of_day` from `hour` to complete the `SLOT_KEYS` columns."""
    return df.withColumns(
        {
            "is_weekend": clock.is_weekend("hour"),
            "hour_of_day": clock.hour_of_day("hour"),
        }
    )


def with_run_ids(hours: DataFrame, alike: Sequence[str] = ()) -> DataFrame:
    """Add a `run` ID shared by a station's consecutive hours with equal values in `alike`."""
    window = Window.partitionBy("station_id", *alike).orderBy("hour")
    return hours.withColumn("run", F.col("hour") - F.row_number().over(window))


def holiday_calendar(readings: DataFrame) -> DataFrame:
    """Return the `holiday` name for each `day` number on which any reading reports one.

    Stations often report a holiday only in its first hour, so one reading marks the whole day for
    all stations. If there are several names, the first in byte order is used.
    """
    holiday_readings = drop_null_rows(readings, "date_time").filter(
        ~F.col("holiday").isin("", "None")
    )
    day = clock.day_number(clock.hour_number("date_time"))
    return holiday_readings.groupBy(day.alias("day")).agg(
        F.min("holiday").alias("holiday")
    )


def road_links(stations: DataFrame) -> DataFrame:
    """Return the (`station_id`, `next_station_id`) edges, excluding nulls and self-loops."""
    has_downstream = F.col("next_station_id") != F.col("station_id")
    return stations.filter(has_downstream).select("station_id", "next_station_id")
