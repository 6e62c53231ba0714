"""Parsers for the `date_time,weather,volume` wire format, sent by sensors or typed by road crews.

They work on batch and streaming DataFrames and preserve all other columns. Fields are trimmed. Only
the volume is validated: time and weather may be any text, and extra fields are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.functions.measures import CONGESTION_THRESHOLD, is_congested
from kerbcount.functions.messages import rejection_message
from kerbcount.functions.text import with_pushdown_barrier, to_int, trim

WIRE_FIELDS = ("date_time", "weather", "volume")

# Length of the feed's reporting batches in seconds. Batch boundaries are aligned to the clock.
BATCH_SECONDS = 5


def is_blank() -> Column:
    """Return whether `value` is null or empty after trimming."""
    return F.coalesce(trim(F.col("value")) == "", F.lit(True))


def is_skipped() -> Column:
    """Return whether `value` is blank or a # comment, which validation silently skips."""
    return F.coalesce(
        F.substring(trim(F.col("value")), 1, 1).isin("", "#"), F.lit(True)
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are null or blank."""
    return lines.filter(~is_blank())


def drop_comments(lines: DataFrame) -> DataFrame:
    """Drop blank and comment lines, and trim `value`."""
    return lines.filter(~is_skipped()).withColumn("value", trim(F.col("value")))


def with_wire_fields(lines: DataFrame) -> DataFrame:
    """Add `date_time`, `weather` and `volume` to every line. Invalid lines get a null volume."""
    trimmed = {name: trim(_field(name)) for name in ("date_time", "weather")}
    return _with_volume(lines).withColumns(trimmed).drop("fields")


def parse_wire(lines: DataFrame) -> DataFrame:
    """Parse lines into readings, dropping invalid ones. A leading # is not treated as a comment."""
    return with_wire_fields(lines).filter(F.col("volume").isNotNull()).drop("value")


def validate_wire(lines: DataFrame) -> DataFrame:
    """Drop blanks and comments, then add `error`: the rejection reason, or null if valid."""
    reason = rejection_message(F.col("value"), len(WIRE_FIELDS), trim(_field("volume")))
    error = F.when(F.col("volume").isNull(), reason)
    return (
        _with_volume(drop_comments(lines))
        .withColumn("error", error)
        .drop("fields", "volume")
    )


def to_wire(readings: DataFrame) -> DataFrame:
    """Serialise readings to wire-format lines in `value`; the inverse of `parse_wire`."""
    return readings.withColumn("value", F.concat_ws(",", *WIRE_FIELDS)).drop(
        *WIRE_FIELDS
    )


def congested(readings: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Return the rows whose `volume` is strictly above the threshold."""
    return readings.filter(is_congested(threshold=threshold))


def _field(name: str) -> Column:
    return F.get("fields", WIRE_FIELDS.index(name))


def _with_volume(lines: DataFrame) -> DataFrame:
    split_lines = lines.withColumn(
        "fields", F.split("value", ",", len(WIRE_FIELDS) + 1)
    )
    return split_lines.withColumn(
        "volume", with_pushdown_barrier(to_int(_field("volume"), padded=True))
    )
