"""Compare observed traffic with an expected baseline for each weather condition and holiday."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import (
    is_congested,
    ratio,
    truncated_div,
    truncated_mean,
)
from kerbcount.functions.weather import is_valid
from kerbcount.operators import archive
from kerbcount.operators.averages import totals_by
from kerbcount.sources.storage import materialize
from kerbcount.sources.tables import read_table

BAND_KELVIN = 5
HEAVY_RAIN_MM = 2.5


def compute_weather_impact(readings: DataFrame) -> DataFrame:
    """Compare volume per weather condition with the mean for the same station, hour and day type.

    Raw averages are confounded by time of day: fog occurs at dawn and storms in the afternoon.
    """
    slot_readings = archive.with_slot(archive.station_counts(readings))
    totals = totals_by(
        slot_readings, *archive.SLOT_KEYS, F.col("weather_main").alias("weather")
    )
    slot_window = Window.partitionBy(*archive.SLOT_KEYS)
    baseline = F.sum("total_volume").over(slot_window) / F.sum("records").over(
        slot_window
    )
    return (
        totals.withColumn("expected", F.col("records") * baseline)
        .groupBy("weather")
        .agg(
            F.sum("records").alias("records"),
            *_observed_vs_expected_aggregates("total_volume")
        )
    )


def compute_holiday_effect(readings: DataFrame) -> DataFrame:
    """Compare volume per holiday and hour with non-holidays on the same weekday."""
    calendar = materialize(archive.holiday_calendar(readings))
    hourly = archive.with_slot(archive.station_hours(readings)).withColumns(
        {"day": clock.day_number("hour"), "weekday": clock.weekday("hour")}
    )
    baseline_window = Window.partitionBy("station_id", "weekday", "hour_of_day")
    baseline = F.avg(F.when(F.col("holiday").isNull(), F.col("volume"))).over(
        baseline_window
    )
    with_baseline = hourly.join(calendar, "day", "left").withColumn(
        "expected", baseline
    )
    return (
        archive.drop_null_rows(with_baseline, "holiday", "expected")
        .groupBy("holiday", "hour_of_day")
        .agg(F.count("*").alias("hours"), *_observed_vs_expected_aggregates("volume"))
    )


def volume_by_band(readings: DataFrame) -> DataFrame:
    """Aggregate volume and congestion by temperature band and precipitation category."""
    band = truncated_div(F.floor("temp"), F.lit(BAND_KELVIN)) * BAND_KELVIN
    precipitation = (
        F.when(~(is_valid("rain_1h") & is_valid("snow_1h")), "unknown")
        .when(F.col("snow_1h") > 0, "snow")
        .when(F.col("rain_1h") >= HEAVY_RAIN_MM, "heavy_rain")
        .when(F.col("rain_1h") > 0, "light_rain")
        .otherwise("dry")
    )
    groups = archive.select_volume_readings(readings).groupBy(
        F.when(is_valid("temp"), band.cast("int")).alias("temp_band"),
        precipitation.alias("precipitation"),
    )
    return groups.agg(
        F.count("*").alias("records"),
        truncated_mean("volume").alias("avg_volume"),
        F.count_if(is_congested()).alias("congested"),
    )


def _observed_vs_expected_aggregates(observed_col: str) -> list[Column]:
    return [
        F.sum(observed_col).alias("observed_volume"),
        F.sum("expected").alias("expected_volume"),
        ratio(F.sum(observed_col), F.sum("expected")).alias("ratio"),
    ]


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of weather on traffic, controlling for station, hour and weekend."""
    return compute_weather_impact(read_table(spark, data_dir, "readings"))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly traffic on each holiday with the non-holiday baseline."""
    return compute_holiday_effect(read_table(spark, data_dir, "readings"))


def temperature_precipitation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average volume and congestion by measured temperature and precipitation."""
    return volume_by_band(read_table(spark, data_dir, "readings"))
