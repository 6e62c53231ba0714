"""Run the monitor with input validation, on a feed of sensor lines and manual entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions.measures import CONGESTION_THRESHOLD
from kerbcount.operators.feed import is_skipped, validate_wire, with_wire_fields
from kerbcount.sources.tables import read_table
from kerbcount.streaming.app import Output, StreamApp
from kerbcount.streaming.lines import get_lateness, union_sources
from kerbcount.streaming.monitor.bulletins import BULLETINS, Bulletins
from kerbcount.streaming.replay import Replay

QUARANTINE = Output("quarantine")


def start_validated_monitor(
    app: StreamApp, feed: DataFrame, threshold: int = CONGESTION_THRESHOLD
) -> None:
    """Quarantine rejects with their `source`; only accepted lines alert and count in the average.

    Unlike in the plain monitor, a reading that was commented out with # is skipped.
    """
    rejects = validate_wire(feed).filter(F.col("error").isNotNull())
    columns = ["source", "line_id", "station_id", "arrival_ts", "value"]
    app.write(QUARANTINE, rejects.select(*columns, F.col("error").alias("reason")))

    skipped = F.col("is_skipped")
    lines = with_wire_fields(feed.withColumn("is_skipped", is_skipped()))
    flags = {
        "skipped": skipped & ~F.col("is_tick"),
        "rejected": ~skipped & F.col("volume").isNull(),
    }
    validated = lines.withColumns(flags).withColumn(
        "volume", F.when(~skipped, F.col("volume"))
    )
    Bulletins(threshold, lateness=get_lateness(feed), flags=tuple(flags)).start(
        app, validated
    )


def validated_feed_monitor(
    spark: SparkSession, data_dir: str, replay: Replay = Replay()
) -> DataFrame:
    """Validate sensor and manual lines, and report rejects, alerts and the average per batch."""
    lines = union_sources(
        sensor=read_table(spark, data_dir, "feed_lines"),
        manual=read_table(spark, data_dir, "manual_lines").withColumnRenamed(
            "entry_id", "line_id"
        ),
    )
    bulletins = replay.run(lines, start_validated_monitor).read(BULLETINS)
    return (
        bulletins.withColumnRenamed("batch_records", "accepted")
        .filter(F.col("skipped") + F.col("accepted") + F.col("rejected") > 0)
        .select(
            "batch_end",
            "skipped",
            "accepted",
            "rejected",
            "alerts",
            "records",
            "avg_volume",
        )
    )
