"""Rolling averages and gap interpolation for each station's hourly time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import truncated_div
from kerbcount.operators.archive import station_hours
from kerbcount.sources.tables import read_table

MAX_INTERPOLATED_HOURS = 6


def trailing_averages(hourly_df: DataFrame) -> DataFrame:
    """Add trailing 24- and 168-hour averages. Frames are range-based, so gaps do not widen them."""
    station_window = Window.partitionBy("station_id").orderBy("hour")

    # Spark recomputes a sliding frame for every row. Subtracting two cumulative sums gives
    # the same result in constant time per row.
    def rolling_total(agg_expr: Column, window_hours: int) -> Column:
        prior = agg_expr.over(
            station_window.rangeBetween(Window.unboundedPreceding, -window_hours)
        )
        return agg_expr.over(station_window) - F.coalesce(prior, F.lit(0))

    def rolling_count_and_mean(window_hours: int) -> list[Column]:
        count = rolling_total(F.count("*"), window_hours)
        mean = truncated_div(rolling_total(F.sum("volume"), window_hours), count)
        return [count.alias(f"hours_{window_hours}"), mean.alias(f"avg_{window_hours}")]

    return hourly_df.select(
        "station_id",
        clock.hour_start("hour").alias("hour_start"),
        "volume",
        *rolling_count_and_mean(24),
        F.max("volume").over(station_window.rangeBetween(-23, 0)).alias("max_24"),
        *rolling_count_and_mean(168),
    )


def interpolate_gaps(
    hourly_df: DataFrame, max_gap: int = MAX_INTERPOLATED_HOURS
) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap` hours. Longer gaps are left unfilled."""
    station_window = Window.partitionBy("station_id").orderBy("hour")
    hours_to_next = F.col("next.hour") - F.col("hour")
    steps, step = F.col("steps"), F.col("step")
    weighted_sum = (
        F.col("volume") * (steps - step) + F.coalesce("next.volume", F.lit(0)) * step
    )
    return (
        hourly_df.withColumn(
            "next", F.lead(F.struct("hour", "volume")).over(station_window)
        )
        .withColumn(
            "steps", F.when(hours_to_next <= max_gap + 1, hours_to_next).otherwise(1)
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), steps - 1)))
        .select(
            "station_id",
            clock.hour_start(F.col("hour") + step).alias("hour_start"),
            truncated_div(weighted_sum, steps).alias("volume"),
            (step > 0).alias("is_filled"),
        )
    )


def rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each station's hourly series with trailing 24-hour and 7-day averages."""
    return trailing_averages(station_hours(read_table(spark, data_dir, "readings")))


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly series per station, interpolating short outages."""
    return interpolate_gaps(station_hours(read_table(spark, data_dir, "readings")))
