"""Emit a boxed alert message for every congested reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions.measures import CONGESTION_THRESHOLD
from kerbcount.functions.messages import alert_message
from kerbcount.operators.feed import WIRE_FIELDS, congested, parse_wire
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.replay import Replay

ALERTS = Output("alerts")


def start_alerts(
    app: StreamApp, feed: DataFrame, threshold: int = CONGESTION_THRESHOLD
) -> None:
    """Store and emit each alert in the same micro-batch as its reading, without deduplication."""
    alerts = congested(parse_wire(feed), threshold)
    rows = alerts.select("line_id", "station_id", "arrival_ts", *WIRE_FIELDS)
    app.write(ALERTS, rows, messages=alert_messages)


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Format each alert as a boxed message preceded by a blank line."""
    return alerts.select(F.concat(F.lit("\n"), alert_message()))


def congestion_alerts(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Raise one boxed alert for every live reading above 6000 vehicles per hour."""
    alerts = runner.run_feed(spark, data_dir, start_alerts).read(ALERTS)
    return alerts.drop("arrival_ts").withColumn("message", alert_message())
