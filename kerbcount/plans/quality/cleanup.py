"""Deduplicate archive readings and normalize their weather labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions.measures import mean_of_totals
from kerbcount.functions.weather import normalize_condition
from kerbcount.operators.archive import select_volume_readings, drop_null_rows
from kerbcount.operators.averages import totals_by
from kerbcount.sources.storage import store, work_folder
from kerbcount.sources.tables import read_table


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the most frequent volume (largest on ties).

    Duplicates are pre-aggregated before the shuffle, so a heavily repeated row does not cause skew.
    """
    keys = ["station_id", "date_time"]
    volume = F.col("traffic_volume")
    variants = (
        drop_null_rows(readings, *keys).groupBy(*keys, volume, "weather_main").count()
    )

    # Use window functions, as a second aggregation is slow at collecting very many small sets.
    volume_window = Window.partitionBy(*keys).orderBy(volume)
    key_window = volume_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency = F.when(
        volume.isNotNull(), F.sum("count").over(volume_window.rangeBetween(0, 0))
    )
    merged = variants.withColumn("votes", frequency).select(
        *keys,
        F.sum("count").over(key_window).alias("source_rows"),
        F.sort_array(F.collect_set("weather_main").over(key_window)).alias("weathers"),
        F.max_by(volume, F.struct("votes", volume)).over(key_window).alias("volume"),
        (
            ~F.min(volume).over(key_window).eqNullSafe(F.max(volume).over(key_window))
        ).alias("has_conflict"),
        F.row_number().over(volume_window).alias("variant"),
    )
    return merged.filter(F.col("variant") == 1).drop("variant")


def average_by_condition(readings: DataFrame) -> DataFrame:
    """Compute average volume per normalized weather condition.

    Readings are aggregated first, so each distinct label is normalized only once.
    """
    label_totals = totals_by(select_volume_readings(readings), "weather_main")
    return label_totals.groupBy(
        normalize_condition(F.col("weather_main")).alias("weather")
    ).agg(
        F.count("weather_main").alias("spellings"),
        F.sum("records").alias("records"),
        mean_of_totals(F.sum("total_volume"), F.sum("records")).alias("avg_volume"),
    )


def readings_consolidation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the archive with duplicate, conflicting and multi-weather rows merged."""
    deduplicated = deduplicate_readings(read_table(spark, data_dir, "readings"))
    output = output or work_folder(spark, "readings")
    return store(deduplicated, f"{output}/consolidated", mode="overwrite")


def weather_label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average volume per weather condition after normalizing label whitespace and case."""
    return average_by_condition(read_table(spark, data_dir, "readings"))
