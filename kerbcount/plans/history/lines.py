"""Line-level views of history for each consumer, for tracing a metric back to its input."""

from pyspark.sql import DataFrame, SparkSession

from kerbcount.operators import history
from kerbcount.sources.tables import read_table


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history lines with headers removed."""
    return history.drop_headers(_read_history_lines(spark, data_dir))


def hour_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour and volume that each history line contributes to the hourly report."""
    volumes = history.hour_volumes(_read_history_lines(spark, data_dir))
    return volumes.select("line_id", "file_id", "hour_label", "volume")


def weather_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather and volume that each history line contributes to the weather report."""
    volumes = history.weather_volumes(_read_history_lines(spark, data_dir))
    return volumes.select("line_id", "file_id", "weather", "volume")


def parse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse history lines into the readings used for replay."""
    readings = history.parse_history(_read_history_lines(spark, data_dir))
    return readings.select("line_id", "file_id", "date_time", "weather", "volume")


def _read_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_lines").select(
        "line_id", "file_id", "value"
    )
