"""Reconstruct the monitor's micro-batches from the stored feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import mean_of_totals
from kerbcount.operators.feed import BATCH_SECONDS, parse_wire
from kerbcount.operators.running_totals import with_running_totals
from kerbcount.sources.tables import read_table


def batch_totals(lines: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Count and sum readings by `batch_end`, the first batch boundary strictly after arrival."""
    batch_end = clock.next_time_boundary("arrival_ts", batch_seconds * clock.SECOND)
    batches = parse_wire(lines).groupBy(batch_end.alias("batch_end"))
    return batches.agg(
        F.count("*").alias("batch_records"), F.sum("volume").alias("batch_volume")
    )


def running_averages(batches: DataFrame) -> DataFrame:
    """Add cumulative `records`, `total_volume` and `avg_volume`, including the current batch."""
    totals = {"records": "batch_records", "total_volume": "batch_volume"}
    cumulative = with_running_totals(batches, "batch_end", totals)
    return cumulative.withColumn(
        "avg_volume", mean_of_totals("total_volume", "records")
    )


def micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and total volume of each 5-second batch in the stored feed."""
    return batch_totals(read_table(spark, data_dir, "feed_lines"))


def running_average_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 5-second batch's totals and the running average as of that batch."""
    return running_averages(micro_batches(spark, data_dir))
