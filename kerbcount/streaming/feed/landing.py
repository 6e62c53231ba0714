"""Store the feed's readings for later analysis, with or without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.operators.feed import WIRE_FIELDS, parse_wire
from kerbcount.session import ROCKSDB_STATE_CONF, query_settings
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.replay import Replay

READINGS = Output("readings")
DISTINCT_READINGS = Output("distinct_readings")


def start_landing(app: StreamApp, feed: DataFrame) -> None:
    """Append every reading to a table exactly once, keeping any duplicates in the feed."""
    readings = parse_wire(feed).select(
        "line_id", "station_id", "arrival_ts", *WIRE_FIELDS
    )
    app.write(READINGS, readings)


def start_deduplication(app: StreamApp, feed: DataFrame) -> None:
    """Append each distinct reading once, in the micro-batch where it first appears.

    Duplicates can arrive arbitrarily late, so the state is never evicted and is kept in RocksDB.
    `dropDuplicates` would send every copy of a reading to one task, so an aggregation is used
    instead: partial aggregation collapses heavily repeated lines before the shuffle.
    """
    dedup_keys = ["station_id", *WIRE_FIELDS]
    deduplicated = (
        parse_wire(feed)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*dedup_keys)
        .agg(
            F.min("line_id").alias("line_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    new_readings = deduplicated.filter("is_new").drop("is_new")
    table = app.table(DISTINCT_READINGS)
    with query_settings(app.spark, ROCKSDB_STATE_CONF):
        app.each_batch(DISTINCT_READINGS.name, new_readings, table.write, mode="update")


def feed_landing(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Parse the live feed and store every reading exactly once."""
    return runner.run_feed(spark, data_dir, start_landing).read(READINGS)


def stream_replay_dedup(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Deduplicate the readings that stations resend after a reconnect."""
    return runner.run_feed(spark, data_dir, start_deduplication).read(DISTINCT_READINGS)
