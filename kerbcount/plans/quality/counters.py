"""Detect traffic counter faults in hourly time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import ratio, truncated_div
from kerbcount.operators.archive import (
    SLOT_KEYS,
    drop_null_rows,
    station_hours,
    with_run_ids,
    with_slot,
)
from kerbcount.session import bounded_tasks
from kerbcount.sources.storage import materialize
from kerbcount.sources.tables import read_table


def find_gaps(hourly_volumes: DataFrame) -> DataFrame:
    """Find every run of missing hours between two observed hours of a station."""
    next_hour = F.lead("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    gaps = hourly_volumes.select(
        "station_id",
        clock.hour_start(F.col("hour") + 1).alias("gap_start"),
        clock.hour_start(next_hour).alias("gap_end"),
        (next_hour - F.col("hour") - 1).alias("missing_hours"),
    )
    return gaps.filter(F.col("missing_hours") > 0)


def find_stuck_runs(hourly_volumes: DataFrame, min_hours: int = 4) -> DataFrame:
    """Find every run of at least `min_hours` consecutive hours with the same volume.

    Nearly all runs last one hour, so only rows where a run has reached `min_hours` are aggregated.
    """
    lag_hours = max(min_hours - 1, 0)
    volume_window = Window.partitionBy("station_id", "volume").orderBy("hour")
    stuck_runs = (
        with_run_ids(hourly_volumes, alike=["volume"])
        .withColumn("since", F.lag("hour", lag_hours).over(volume_window))
        .filter(F.col("since") == F.col("hour") - lag_hours)
        .groupBy("station_id", "volume", "run")
        .agg(
            clock.hour_start(F.min("since")).alias("run_start"),
            clock.hour_start(F.max("hour") + 1).alias("run_end"),
            (F.count("*") + lag_hours).alias("hours"),
        )
    )
    return stuck_runs.select("station_id", "run_start", "run_end", "hours", "volume")


def find_outliers(
    hourly_volumes: DataFrame, mad_threshold: int = 5, min_hours: int = 8
) -> DataFrame:
    """Find hours more than `mad_threshold` median absolute deviations from their slot's median.

    Medians are used because the outliers themselves would inflate a mean and standard deviation.
    """
    slot_window = Window.partitionBy(*SLOT_KEYS)
    deviation = F.col("volume") - F.col("median_volume")
    return (
        with_slot(hourly_volumes)
        .withColumn("median_volume", F.median("volume").over(slot_window))
        .withColumn("peers", F.count("*").over(slot_window))
        .filter(F.col("peers") >= min_hours)
        .withColumn("mad", F.median(F.abs(deviation)).over(slot_window))
        .filter((F.col("mad") > 0) & (F.abs(deviation) > mad_threshold * F.col("mad")))
        .select(
            "station_id",
            clock.hour_start("hour").alias("hour_start"),
            "volume",
            "median_volume",
            "mad",
            F.when(deviation > 0, "high").otherwise("low").alias("direction"),
        )
    )


def find_level_shifts(hourly_volumes: DataFrame, min_days: int = 4) -> DataFrame:
    """Find the strongest change point in each station's daily totals, using complete weekdays.

    The series is split where the cumulative sum deviates most from a straight line (CUSUM).
    """
    daily_totals = (
        hourly_volumes.filter(~clock.is_weekend("hour"))
        .groupBy("station_id", clock.date_of("hour").alias("date"))
        .agg(F.count("*").alias("hours"), F.sum("volume").alias("total"))
        .filter(F.col("hours") == 24)
    )
    cumulative_window = Window.partitionBy("station_id").orderBy("date")
    station_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_splits = daily_totals.select(
        "station_id",
        F.count("*").over(station_window).alias("days"),
        F.lead("date").over(cumulative_window).alias("shift_date"),
        F.count("*").over(cumulative_window).alias("days_before"),
        F.sum("total").over(cumulative_window).cast("decimal(19, 0)").alias("before"),
        F.sum("total").over(station_window).cast("decimal(19, 0)").alias("in_all"),
    )
    n, k, prefix_sum, total_sum = map(
        F.col, ["days", "days_before", "before", "in_all"]
    )
    rank_window = Window.partitionBy("station_id").orderBy(
        -F.abs(n * prefix_sum - k * total_sum), k
    )
    return (
        candidate_splits.filter((n >= min_days) & (k < n))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(
            "station_id",
            "days",
            "shift_date",
            "days_before",
            truncated_div(prefix_sum, k).alias("avg_before"),
            truncated_div(total_sum - prefix_sum, n - k).alias("avg_after"),
        )
    )


def compare_neighbours(hourly_volumes: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the volume ratio and correlation of each station and the next over shared hours."""
    links = drop_null_rows(stations, "next_station_id").select(
        "station_id", "next_station_id"
    )
    downstream = hourly_volumes.select(
        F.col("station_id").alias("next_station_id"),
        "hour",
        F.col("volume").alias("next_volume"),
    )
    pairs = hourly_volumes.join(links, "station_id").join(
        downstream, ["next_station_id", "hour"]
    )
    both_vary = (F.min("volume") < F.max("volume")) & (
        F.min("next_volume") < F.max("next_volume")
    )
    stddev_product = F.when(
        both_vary, F.stddev_pop("volume") * F.stddev_pop("next_volume")
    )
    pair_stats = pairs.groupBy("station_id").agg(
        F.count("*").alias("shared_hours"),
        ratio(F.sum("next_volume"), F.sum("volume")).alias("volume_ratio"),
        ratio(F.covar_pop("volume", "next_volume"), stddev_product).alias(
            "correlation"
        ),
    )
    return links.join(pair_stats, "station_id", "left").fillna({"shared_hours": 0})


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each station's hourly counts."""
    return find_gaps(station_hours(read_table(spark, data_dir, "readings")))


def stuck_counter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counters that report the same volume for several consecutive hours."""
    readings = read_table(spark, data_dir, "readings")
    with bounded_tasks(readings):
        return materialize(find_stuck_runs(station_hours(readings)))


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly counts that deviate strongly from the station's median for that time slot."""
    return find_outliers(station_hours(read_table(spark, data_dir, "readings")))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest sustained shift in each station's traffic level."""
    return find_level_shifts(station_hours(read_table(spark, data_dir, "readings")))


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each counter with its downstream neighbour."""
    hourly_volumes = station_hours(read_table(spark, data_dir, "readings"))
    return compare_neighbours(hourly_volumes, read_table(spark, data_dir, "stations"))
