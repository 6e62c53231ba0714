"""Validate manual counts entered by road crews and compare them with sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.operators.as_of import as_of_join
from kerbcount.operators.feed import drop_comments, parse_wire, validate_wire
from kerbcount.sources.storage import materialize, work_folder
from kerbcount.sources.tables import read_table

MAX_SENSOR_AGE = 10 * clock.MINUTE


def submit_entries(
    entries: DataFrame, feed_folder: str, quarantine_folder: str
) -> DataFrame:
    """Publish valid lines, quarantine the rest, and return each validated `line` and its `error`.

    Valid lines are appended as text files to `feed_folder`, which a running monitor may watch.
    """
    validated = materialize(validate_wire(entries).withColumnRenamed("value", "line"))
    is_valid = F.col("error").isNull()
    validated.filter(~is_valid).write.mode("append").parquet(quarantine_folder)
    validated.filter(is_valid).select("line").write.mode("append").text(feed_folder)
    return validated


def compare_with_sensors(
    entries: DataFrame, feed_lines: DataFrame, max_age: int = MAX_SENSOR_AGE
) -> DataFrame:
    """As-of join each manual count to its station's latest sensor reading within `max_age`."""
    manual_counts = parse_wire(drop_comments(entries)).select(
        "entry_id", "station_id", "arrival_ts", F.col("volume").alias("manual_volume")
    )
    sensor_readings = parse_wire(feed_lines).withColumnRenamed(
        "volume", "sensor_volume"
    )
    joined = as_of_join(
        manual_counts,
        sensor_readings,
        "station_id",
        "arrival_ts",
        ["line_id", "sensor_volume"],
        max_age,
    )
    difference = F.col("manual_volume").cast("long") - F.col("sensor_volume")
    return joined.withColumn("difference", difference).drop("arrival_ts")


def manual_entry_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate manual counts: publish valid lines and quarantine the rest with the reason."""
    output = output or work_folder(spark, "manual_entries")
    entries = read_table(spark, data_dir, "manual_lines")
    validated = submit_entries(entries, f"{output}/accepted", f"{output}/quarantine")
    return validated.select("entry_id", "line", "error")


def manual_sensor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manual count with the station's most recent sensor reading."""
    entries = read_table(spark, data_dir, "manual_lines")
    return compare_with_sensors(entries, read_table(spark, data_dir, "feed_lines"))
