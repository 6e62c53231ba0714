"""Traffic volume profiles by hour, weather, weekday and station."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import (
    PERCENTILE_ACCURACY,
    is_congested,
    mean_of_totals,
)
from kerbcount.operators.archive import (
    SLOT_KEYS,
    select_volume_readings,
    drop_null_rows,
    station_counts,
    with_slot,
)
from kerbcount.operators.histograms import exact_percentiles, histogram, sigma_clip
from kerbcount.sources.tables import read_table


def summarize_by_hour_and_weather(readings: DataFrame) -> DataFrame:
    """Aggregate volume and congestion by hour of day and weather, with subtotals tagged by `grain`.

    Readings are pre-aggregated so that the cube does not expand every input row into four.
    """
    pre_aggregated = _group_by_hour_and_weather(readings).agg(
        F.count("*").alias("records"),
        F.sum("volume").alias("total_volume"),
        F.max("volume").alias("max_volume"),
        F.count_if(is_congested()).alias("congested"),
    )
    grains = F.lit(["hour_weather", "hour", "weather", "all"])
    summary = pre_aggregated.cube("hour_of_day", "weather").agg(
        grains[F.grouping_id().cast("int")].alias("grain"),
        F.sum("records").alias("records"),
        mean_of_totals(F.sum("total_volume"), F.sum("records")).alias("avg_volume"),
        F.max("max_volume").alias("max_volume"),
        F.sum("congested").alias("congested"),
    )
    return summary.select("grain", *summary.drop("grain").columns)


def volume_percentiles(readings: DataFrame) -> DataFrame:
    """Compute approximate p50, p85 and p99 volume per hour of day and weather."""
    percentiles = F.percentile_approx("volume", [0.5, 0.85, 0.99], PERCENTILE_ACCURACY)
    return _group_by_hour_and_weather(readings).agg(
        F.count("*").alias("records"),
        percentiles[0].alias("p50"),
        percentiles[1].alias("p85"),
        percentiles[2].alias("p99"),
    )


def weekly_profiles(readings: DataFrame) -> DataFrame:
    """Compute the mean and exact p15, p50 and p85 volume per station, weekday and hour."""
    group_keys = ["station_id", "weekday", "hour_of_day"]
    counts = with_slot(station_counts(readings)).withColumn(
        "weekday", clock.weekday("hour")
    )
    summary = exact_percentiles(histogram(counts, group_keys), group_keys, [15, 50, 85])
    avg_volume = mean_of_totals("total_volume", "records").alias("avg_volume")
    return summary.select(*group_keys, "records", avg_volume, "p15", "p50", "p85")


def sigma_clipped_means(readings: DataFrame) -> DataFrame:
    """Compute mean volume per station, day type and hour after iterative three-sigma clipping."""
    clipped = sigma_clip(
        histogram(with_slot(station_counts(readings)), SLOT_KEYS), SLOT_KEYS
    )
    return clipped.select(
        *SLOT_KEYS,
        F.col("records").alias("kept"),
        "removed",
        (F.col("total_volume") / F.col("records")).alias("mean_volume"),
        "min_volume",
        "max_volume",
    )


def _group_by_hour_and_weather(readings: DataFrame) -> GroupedData:
    return select_volume_readings(drop_null_rows(readings, "date_time")).groupBy(
        F.hour("date_time").alias("hour_of_day"), F.col("weather_main").alias("weather")
    )


def hour_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic volume and congestion by hour of day and weather."""
    return summarize_by_hour_and_weather(read_table(spark, data_dir, "readings"))


def approx_volume_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume percentiles per hour and weather to help set alert thresholds."""
    return volume_percentiles(read_table(spark, data_dir, "readings"))


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's weekly profile: mean volume and percentiles per weekday and hour."""
    return weekly_profiles(read_table(spark, data_dir, "readings"))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's hourly baseline, excluding outliers such as faults and incidents."""
    return sigma_clipped_means(read_table(spark, data_dir, "readings"))
