"""Line-level views of the stored feed, for tracing how the monitor and validator process it."""

from pyspark.sql import DataFrame, SparkSession

from kerbcount.operators import feed
from kerbcount.sources.tables import read_table


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank feed lines."""
    return feed.drop_blank_lines(_read_feed_lines(spark, data_dir))


def drop_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed feed lines that are neither blank nor comments."""
    return feed.drop_comments(_read_feed_lines(spark, data_dir))


def validate_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each sensor line, with the reason for any rejection."""
    return feed.validate_wire(_read_feed_lines(spark, data_dir))


def parse_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed lines into the readings that the monitor consumes."""
    readings = feed.parse_wire(_read_feed_lines(spark, data_dir))
    return readings.select("line_id", "station_id", *feed.WIRE_FIELDS)


def congested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings that are above the congestion threshold."""
    return feed.congested(parse_wire(spark, data_dir))


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines").select(
        "line_id", "station_id", "value"
    )
