"""Compare live readings with each station's historical average."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import truncated_mean
from kerbcount.operators.archive import (
    SLOT_KEYS,
    drop_null_rows,
    station_counts,
    with_slot,
)
from kerbcount.sources.storage import store, work_folder
from kerbcount.sources.tables import read_table
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.lines import station_readings
from kerbcount.streaming.replay import Replay

# A reading deviates if it is strictly outside these multiples of its baseline.
LOW_FACTOR = 0.5
HIGH_FACTOR = 1.5

DEVIATIONS = Output("deviations")


def store_baselines(readings: DataFrame, path: str) -> DataFrame:
    """Materialize the positive mean volumes per station, day type and hour as `baseline`."""
    by_slot = with_slot(station_counts(readings)).groupBy(*SLOT_KEYS)
    baselines = by_slot.agg(truncated_mean("volume").alias("baseline"))
    return store(baselines.filter(F.col("baseline") > 0), path)


def start_deviations(app: StreamApp, feed: DataFrame, baselines: DataFrame) -> None:
    """Write readings that deviate from their baseline as they arrive.

    The query is stateless, so adaptive query execution applies: Spark broadcasts the stored
    baselines while they are small, and otherwise splits the skewed partitions of hot stations.
    """
    app.write(DEVIATIONS, find_deviations(station_readings(feed), baselines))


def find_deviations(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return readings that deviate from their baseline, with a high or low `direction`."""
    direction = F.when(F.col("volume") > HIGH_FACTOR * F.col("baseline"), "high").when(
        F.col("volume") < LOW_FACTOR * F.col("baseline"), "low"
    )
    readings = with_slot(readings.withColumn("hour", clock.hour_number("arrival_ts")))
    classified = readings.join(baselines, list(SLOT_KEYS)).select(
        "line_id",
        "station_id",
        "arrival_ts",
        "volume",
        "baseline",
        direction.alias("direction"),
    )
    return drop_null_rows(classified, "direction")


def stream_baseline_deviation(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Flag live readings far above or below the station's historical average for that hour."""
    readings = read_table(spark, data_dir, "readings")
    baselines = store_baselines(readings, work_folder(spark, "baselines"))
    start_query = functools.partial(start_deviations, baselines=baselines)
    return runner.run_feed(spark, data_dir, start_query).read(DEVIATIONS)
