"""Build a watermarked feed from a stream of lines, and extract readings from a feed."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import is_congested
from kerbcount.operators.archive import drop_null_rows
from kerbcount.operators.feed import parse_wire, with_wire_fields


def as_feed(lines_and_ticks: DataFrame, lateness_seconds: int) -> DataFrame:
    """Add an `event_time` column with a watermark that allows the given lateness."""
    events = lines_and_ticks.withColumn("event_time", clock.to_event_time("arrival_ts"))
    # Add one millisecond so that a line exactly at the lateness limit is not dropped.
    return events.withWatermark(
        "event_time", f"{1000 * lateness_seconds + 1} milliseconds"
    )


def get_lateness(feed: DataFrame) -> int:
    """Return the feed's allowed lateness in microseconds."""
    return (
        feed.schema["event_time"].metadata["spark.watermarkDelayMs"]
        // 1000
        * clock.SECOND
    )


def with_ticks(lines: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union lines with ticks (heartbeat rows with only an `arrival_ts`), flagged by `is_tick`."""
    return lines.withColumn("is_tick", F.lit(False)).unionByName(
        ticks.withColumn("is_tick", F.lit(True)), allowMissingColumns=True
    )


def union_sources(**sources: DataFrame) -> DataFrame:
    """Union several tables or streams, tagging each line with its `source`."""
    tagged = [
        lines.withColumn("source", F.lit(name)) for name, lines in sources.items()
    ]
    return functools.reduce(DataFrame.unionByName, tagged)


def station_readings(feed: DataFrame) -> DataFrame:
    """Return the parsed readings with a non-null `station_id`."""
    return parse_wire(drop_null_rows(feed, "station_id"))


def readings_and_ticks(feed: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return the readings that match `condition`, plus the ticks, for windowed aggregations.

    Spark pushes filters below the watermark, so ticks would not advance it if they were dropped
    here. They have a null volume; the groups they form are dropped after aggregating.
    """
    predicate = F.col("volume").isNotNull()
    if condition is not None:
        predicate &= condition
    return with_wire_fields(feed).filter(predicate | F.col("is_tick"))


def station_alerts_and_ticks(feed: DataFrame, threshold: int) -> DataFrame:
    """Return the congested readings with a non-null `station_id`, plus the ticks."""
    is_alert = F.col("station_id").isNotNull() & is_congested(threshold=threshold)
    return readings_and_ticks(feed, is_alert)
