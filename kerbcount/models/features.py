"""Feature preparation and log transforms shared by the volume models.

Effects on traffic are multiplicative: snow reduces volume by a fifth on busy and quiet roads alike.
The models therefore use log volume, where these effects are additive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import (
    MAX_PLAUSIBLE_VOLUME,
    is_plausible,
    truncated_mean,
)
from kerbcount.functions.weather import CONDITIONS, normalize_condition
from kerbcount.operators.archive import drop_null_rows, holiday_calendar
from kerbcount.sources.storage import materialize

# Added before the log transform to dampen small fluctuations in low night-time counts.
_VOLUME_OFFSET = 50

# A larger log-scale residual indicates a fault or an incident rather than a change in demand.
_MAX_LOG_RESIDUAL = 0.4


def to_log(volume: Column) -> Column:
    """Transform a volume to the log scale used by the models."""
    return F.log(volume + _VOLUME_OFFSET)


def from_log(log_volume: Column) -> Column:
    """Invert `to_log` and clamp the result to the plausible volume range."""
    return _clamp(F.exp(log_volume) - _VOLUME_OFFSET, 0.0, MAX_PLAUSIBLE_VOLUME)


def clip_residual(residual: Column) -> Column:
    """Clip a log-scale residual so that a single outlier hour cannot dominate a mean."""
    return _clamp(residual, -_MAX_LOG_RESIDUAL, _MAX_LOG_RESIDUAL)


def encode_condition(weather_col: str) -> Column:
    """Encode a weather label as its 1-based index in `CONDITIONS`, or 0 if unknown."""
    return F.array_position(
        F.lit(list(CONDITIONS)), normalize_condition(F.col(weather_col))
    ).cast("int")


def build_hourly_features(readings: DataFrame) -> DataFrame:
    """Aggregate the mean plausible `volume` and weather `condition` per `station_id` and `hour`.

    Weather is aggregated independently: an hour with no valid volume is kept with a null `volume`.
    """
    volume = F.when(is_plausible("traffic_volume"), F.col("traffic_volume"))
    return (
        drop_null_rows(readings, "date_time")
        .groupBy("station_id", clock.hour_number("date_time").alias("hour"))
        .agg(
            truncated_mean(volume).alias("volume"),
            F.max(encode_condition("weather_main")).alias("condition"),
        )
    )


def with_holidays(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `is_holiday`, based on the days marked as holidays in the readings."""
    calendar = materialize(holiday_calendar(readings).select("day"))
    joined = hourly.join(calendar, clock.day_number("hour") == F.col("day"), "left")
    return joined.withColumn("is_holiday", F.col("day").isNotNull()).drop("day")


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
