"""Monitor the feed's data quality and traffic volume distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import PERCENTILE_ACCURACY, truncated_mean
from kerbcount.functions.text import to_timestamp
from kerbcount.operators.feed import is_blank, with_wire_fields
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.lines import readings_and_ticks
from kerbcount.streaming.replay import Replay

MAX_ON_TIME_DELAY = 60 * clock.SECOND

HEALTH = Output("health")
PERCENTILES = Output("percentiles", key=("period_start",))


def start_health(app: StreamApp, feed: DataFrame) -> None:
    """Count lines, data quality issues and distinct senders per minute of arrival.

    Lines are pre-aggregated by minute and block of 64 station IDs. Each block tracks its senders in
    a bitmap, which gives an exact distinct count without a separate state row per sender.
    """
    block = F.shiftright("station_id", 6).alias("block")
    bit_position = F.pmod("station_id", F.lit(64)).cast("int")
    sender_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
    is_line = ~F.col("is_tick")
    is_reading = F.col("volume").isNotNull()
    delay = clock.to_micros("arrival_ts") - clock.to_micros(
        to_timestamp(F.col("date_time"))
    )
    by_block = (
        with_wire_fields(feed)
        .withColumn("delay", delay)
        .groupBy(F.window("event_time", "1 minute"), block)
        .agg(
            F.count_if(is_line).alias("total_lines"),
            F.count_if(is_line & ~is_reading & is_blank()).alias("blank"),
            F.count_if(~is_reading & ~is_blank()).alias("malformed"),
            F.count_if(is_reading).alias("records"),
            F.count_if(is_reading & F.col("delay").isNull()).alias("bad_times"),
            F.count_if(is_reading & (F.col("delay") > MAX_ON_TIME_DELAY)).alias(
                "delayed"
            ),
            F.coalesce(F.bit_count(F.bit_or(sender_bit)), F.lit(0)).alias("senders"),
        )
    )
    app.write(
        HEALTH,
        by_block.filter(F.col("total_lines") > 0),
        finish=_sum_blocks_by_minute,
        detach=True,
    )


def _sum_blocks_by_minute(by_block: DataFrame) -> DataFrame:
    metric_columns = by_block.drop("window", "block").columns
    return by_block.groupBy(
        clock.from_event_time("window.start").alias("minute_start")
    ).agg(*[F.sum(name).alias(name) for name in metric_columns])


def start_percentiles(
    app: StreamApp, feed: DataFrame, period: str = "15 minutes"
) -> None:
    """Maintain mean, p50 and p95 volume per period, using a mergeable sketch for percentiles."""
    percentiles = F.percentile_approx("volume", [0.5, 0.95], PERCENTILE_ACCURACY)
    period_stats = (
        readings_and_ticks(feed)
        .groupBy(F.window("event_time", period))
        .agg(
            clock.from_event_time("window.start").alias("period_start"),
            F.count("volume").alias("records"),
            truncated_mean("volume").alias("avg_volume"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p95"),
        )
    )
    app.write(PERCENTILES, period_stats.filter(F.col("records") > 0).drop("window"))


def stream_feed_health(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Count received lines, silently dropped lines, invalid timestamps and delays per minute."""
    return runner.run_feed(spark, data_dir, start_health, close_windows=True).read(
        HEALTH
    )


def stream_approx_percentiles(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Track the median and 95th percentile of live volume, which are robust to faulty counts."""
    return runner.run_feed(spark, data_dir, start_percentiles).read(PERCENTILES)
