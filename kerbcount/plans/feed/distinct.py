"""Estimate distinct reading and station counts in the feed from hourly HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.operators.feed import WIRE_FIELDS, parse_wire
from kerbcount.sources.storage import store, work_folder
from kerbcount.sources.tables import read_table

# HyperLogLog with 2^15 registers takes at most 32 kB and has a standard error of 0.6 percent.
SKETCH_BITS = 15


def hourly_sketches(lines: DataFrame) -> DataFrame:
    """Aggregate readings by arrival `hour` into a `records` count and mergeable HLL sketches."""
    reading_hash = F.xxhash64(F.col("station_id").isNull(), "station_id", *WIRE_FIELDS)
    return (
        parse_wire(lines)
        .groupBy(clock.hour_number("arrival_ts").alias("hour"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(reading_hash, SKETCH_BITS).alias("readings"),
            F.hll_sketch_agg("station_id", SKETCH_BITS).alias("stations"),
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches into distinct count estimates per hour, per day and overall."""
    periods = F.create_map(
        F.lit("hour"),
        F.col("hour"),
        F.lit("day"),
        F.col("hour") - clock.hour_of_day("hour"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "first_hour"))
        .groupBy("grain", clock.hour_start("first_hour").alias("period_start"))
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("readings")).alias(
                "distinct_readings"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias(
                "distinct_stations"
            ),
        )
    )


def approx_distinct_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store hourly sketches and use them to estimate distinct reading and station counts."""
    sketches = hourly_sketches(read_table(spark, data_dir, "feed_lines"))
    output = output or work_folder(spark, "sketches")
    return distinct_estimates(
        store(sketches, f"{output}/hourly_sketches", mode="overwrite")
    )
