"""Compute the running average volume over all readings since the stream started."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions.measures import mean_of_totals
from kerbcount.functions.messages import average_message
from kerbcount.operators.averages import totals_by
from kerbcount.operators.feed import parse_wire
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.replay import Replay

AVERAGE = Output("average", key=())


def start_average(app: StreamApp, feed: DataFrame) -> None:
    """Keep one row with the sum, count and mean of all volumes, and emit it after every batch."""
    totals = totals_by(parse_wire(feed)).filter(F.col("records") > 0)
    average = totals.withColumn("avg_volume", mean_of_totals("total_volume", "records"))
    app.write(AVERAGE, average, messages=lambda df: df.select(average_message()))


def running_average(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Compute the running average volume over all readings on the live feed."""
    average = runner.run_feed(spark, data_dir, start_average).read(AVERAGE)
    message = average_message().alias("message")
    return average.select("total_volume", "records", "avg_volume", message)
