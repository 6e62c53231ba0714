"""Detect stations that stop sending data and record when they resume."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.operators.archive import drop_null_rows
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.lines import get_lateness
from kerbcount.streaming.replay import Replay
from kerbcount.streaming.rules import StationRule

SILENCES = Output("silences", key=("station_id", "last_seen_ts"))


@dataclass(frozen=True)
class Silences(StationRule):
    """Flag stations that send no lines of any kind for more than `max_quiet` microseconds.

    A gap is only evaluated once no line within the feed's allowed `lateness` could change it.
    """

    max_quiet: int = 10 * clock.MINUTE
    lateness: int = 0

    output = SILENCES
    memory = "spans array<struct<first bigint, last bigint, reported boolean>>"

    def start(self, app: StreamApp, feed: DataFrame) -> None:
        """Write each gap once it exceeds `max_quiet`, and upsert `resumed_ts` when it ends."""
        arrivals = feed.select("station_id", clock.to_micros("arrival_ts").alias("at"))
        replace(self, lateness=get_lateness(feed)).start_on(app, arrivals)

    def advance(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """For each span of arrivals, find whether the station went `silent` and when it `resumed`.

        A reportable gap cannot fit inside a time bucket of length `max_quiet`, so a station's
        arrivals are aggregated into one span per bucket, regardless of their rate. A span
        `is_open` while a late line could still follow it.
        """
        (max_arrival,) = batch.agg(F.max("at")).first()
        watermark = F.lit(max_arrival).cast("long") - self.lateness
        arrivals = drop_null_rows(batch, "station_id").selectExpr(
            "station_id", "at AS first", "at AS last"
        )
        spans = (
            state.select("station_id", F.inline("spans"))
            .unionByName(arrivals, allowMissingColumns=True)
            .groupBy(
                "station_id", clock.floor_div("first", self.max_quiet).alias("slot")
            )
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                (F.count_if("reported") > 0).alias("reported"),
                F.bool_or(F.col("reported").isNull()).alias("has_news"),
                F.bool_or(F.col("reported").isNotNull()).alias("was_open"),
            )
        )
        window = Window.partitionBy("station_id").orderBy("slot")
        # Drop late lines that precede all open spans: the state around them has been evicted.
        min_open_slot = F.expr(
            "min(if(was_open, slot, NULL)) OVER (PARTITION BY station_id)"
        )
        spans = spans.withColumn("oldest", min_open_slot).filter(
            "(slot < oldest) IS NOT TRUE"
        )
        spans = spans.withColumns(
            {
                "resumed": F.lead("first").over(window),
                "moved": F.lead("has_news").over(window),
            }
        )
        is_timed_out = F.least("resumed", watermark) - F.col("last") > self.max_quiet
        is_open = F.coalesce(F.col("resumed") > watermark, F.lit(True))
        return spans.withColumns(
            {"silent": F.col("reported") | is_timed_out, "is_open": is_open}
        )

    def findings(self, processed: DataFrame) -> DataFrame:
        return processed.filter("silent AND (moved OR NOT reported)").select(
            "station_id",
            clock.from_micros("last").alias("last_seen_ts"),
            clock.from_micros("resumed").alias("resumed_ts"),
        )

    def remember(self, processed: DataFrame) -> DataFrame:
        span = F.struct("first", "last", F.expr("silent IS TRUE").alias("reported"))
        new_state = processed.groupBy("station_id").agg(
            F.collect_list(F.when(F.col("is_open"), span)).alias("spans"),
            F.expr("bool_or(has_news OR silent <> reported OR NOT is_open)").alias(
                "changed"
            ),
        )
        return new_state.filter("changed").drop("changed")


def stream_silent_stations(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Report stations that stop sending for more than ten minutes, and when they resume."""
    return runner.run_feed(spark, data_dir, Silences().start).read(SILENCES)
