"""Station-level congestion: episodes, monthly rankings and threshold backtesting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import CONGESTION_THRESHOLD, is_congested
from kerbcount.operators.archive import station_counts, station_hours, with_run_ids
from kerbcount.operators.feed import congested
from kerbcount.sources.tables import read_table

CANDIDATE_THRESHOLDS = range(4000, 8001, 250)


def find_episodes(
    hourly: DataFrame, threshold: int = CONGESTION_THRESHOLD
) -> DataFrame:
    """Return each run of consecutive congested hours with its peak (the earliest on ties)."""
    runs = with_run_ids(congested(hourly, threshold)).groupBy("station_id", "run")
    episodes = runs.agg(
        clock.hour_start(F.min("hour")).alias("episode_start"),
        clock.hour_start(F.max("hour") + 1).alias("episode_end"),
        F.count("*").alias("hours"),
        clock.hour_start(F.min_by("hour", F.struct(-F.col("volume"), "hour"))).alias(
            "peak_start"
        ),
        F.max("volume").alias("peak_volume"),
        F.sum(F.col("volume") - threshold).alias("excess_volume"),
    )
    return episodes.drop("run")


def rank_stations(
    hourly: DataFrame,
    stations: DataFrame,
    top_n: int = 5,
    threshold: int = CONGESTION_THRESHOLD,
) -> DataFrame:
    """Return the `top_n` stations per district and month by congested hours, then excess volume."""
    monthly = hourly.groupBy(
        "station_id", clock.month_of("hour").alias("count_month")
    ).agg(
        F.count("*").alias("hours"),
        F.count_if(is_congested(threshold=threshold)).alias("congested_hours"),
        F.sum(F.greatest(F.col("volume") - threshold, F.lit(0))).alias("excess_volume"),
    )
    rank_window = Window.partitionBy("district", "count_month").orderBy(
        F.desc("congested_hours"), F.desc("excess_volume"), "station_id"
    )
    ranked = (
        monthly.filter(F.col("congested_hours") > 0)
        .join(stations, "station_id", "left")
        .select(
            "district",
            "count_month",
            F.row_number().over(rank_window).alias("place"),
            "station_id",
            "station_name",
            "hours",
            "congested_hours",
            "excess_volume",
        )
    )
    return ranked.filter(F.col("place") <= top_n)


def sweep_thresholds(
    readings: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the alerts each threshold would have raised, and the affected stations and station-days.

    Thresholds stay as columns until the final unpivot, so one scan suffices and no rows are duplicated.
    """
    daily_alerts = (
        congested(station_counts(readings), min(thresholds))
        .groupBy("station_id", clock.day_number("hour"))
        .agg(
            *[
                F.count_if(is_congested(threshold=t)).alias(f"alerts_{t}")
                for t in thresholds
            ]
        )
    )
    station_alerts = daily_alerts.groupBy("station_id").agg(
        *[F.sum(f"alerts_{t}").alias(f"alerts_{t}") for t in thresholds],
        *[F.count_if(F.col(f"alerts_{t}") > 0).alias(f"days_{t}") for t in thresholds],
    )
    metrics = [
        F.struct(
            F.lit(t).alias("threshold"),
            F.coalesce(F.sum(f"alerts_{t}"), F.lit(0)).alias("alerts"),
            F.count_if(F.col(f"alerts_{t}") > 0).alias("station_count"),
            F.coalesce(F.sum(f"days_{t}"), F.lit(0)).alias("station_days"),
        )
        for t in thresholds
    ]
    return station_alerts.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group congested hours into episodes with start, duration, peak and excess volume."""
    return find_episodes(station_hours(read_table(spark, data_dir, "readings")))


def top_congested_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most congested stations per district and month."""
    hourly = station_hours(read_table(spark, data_dir, "readings"))
    return rank_stations(hourly, read_table(spark, data_dir, "stations"))


def congestion_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert thresholds from 4000 to 8000 on the archive."""
    return sweep_thresholds(read_table(spark, data_dir, "readings"))
