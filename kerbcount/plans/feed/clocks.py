"""Correct stored readings for per-station clock skew, using the receiver's clock as reference."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.text import to_timestamp
from kerbcount.operators.archive import drop_null_rows
from kerbcount.operators.feed import parse_wire
from kerbcount.sources.storage import materialize
from kerbcount.sources.tables import read_table

# A corrected timestamp further than this from its arrival time is treated as invalid, not late.
MAX_DELIVERY_DELAY = 24 * clock.HOUR

# `lead` values are first bucketed into ranges of this many seconds. This keeps both the number of
# ranges and the distinct values per range below a million, regardless of a station's row count.
_RANGE_SECONDS = 800_000


def clock_offsets(leads: DataFrame) -> DataFrame:
    """Compute each station's `offset_seconds` as the lower median of its non-null `lead` values.

    Outages delay a minority of the lines by hours, which would skew a mean but not the median.
    """
    bins = (
        drop_null_rows(leads, "lead")
        .groupBy("station_id", "lead")
        .agg(F.count("*").alias("records"))
    )
    bins = bins.withColumn("range", clock.floor_div("lead", _RANGE_SECONDS))
    ranges = bins.groupBy("station_id", "range").agg(F.sum("records").alias("records"))
    median_rank = F.ceil(F.sum("records").over(Window.partitionBy("station_id")) / 2)
    median_ranges = _find_bin_containing_rank(
        ranges.withColumn("rank", median_rank), "range"
    ).drop("records")
    medians = _find_bin_containing_rank(
        bins.join(median_ranges, ["station_id", "range"]), "lead"
    )
    return medians.select("station_id", F.col("lead").alias("offset_seconds"))


def _find_bin_containing_rank(bins: DataFrame, order_col: str) -> DataFrame:
    """Return each station's bin containing the record at `rank`, with `rank` relative to it."""
    cumulative_count = F.sum("records").over(
        Window.partitionBy("station_id").orderBy(order_col)
    )
    ranked = bins.withColumn(
        "rank", F.col("rank") - cumulative_count + F.col("records")
    )
    return ranked.filter("rank BETWEEN 1 AND records")


def correct_clocks(lines: DataFrame) -> DataFrame:
    """Compute `corrected_ts` and its `time_source` for every reading that has a station ID."""
    lead = _epoch_seconds(to_timestamp(F.col("date_time"))) - _epoch_seconds(
        F.col("arrival_ts")
    )
    readings = parse_wire(drop_null_rows(lines, "station_id")).withColumn("lead", lead)
    readings = materialize(
        readings.select("line_id", "station_id", "volume", "arrival_ts", "lead")
    )

    corrected_micros = (
        _epoch_seconds(F.col("arrival_ts")) + F.expr("lead - offset_seconds")
    ) * clock.SECOND
    is_within_tolerance = (
        F.abs(corrected_micros - clock.to_micros("arrival_ts")) <= MAX_DELIVERY_DELAY
    )
    corrected_ts = F.when(
        is_within_tolerance, clock.from_micros(corrected_micros)
    ).otherwise(F.col("arrival_ts"))
    return readings.join(
        materialize(clock_offsets(readings)), "station_id", "left"
    ).select(
        "line_id",
        "station_id",
        "volume",
        "offset_seconds",
        corrected_ts.alias("corrected_ts"),
        F.when(is_within_tolerance, "sensor").otherwise("arrival").alias("time_source"),
    )


def _epoch_seconds(timestamp: Column) -> Column:
    return clock.floor_div(clock.to_micros(timestamp), clock.SECOND)


def feed_clock_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's clock offset and align its readings with the receiver's clock."""
    return correct_clocks(read_table(spark, data_dir, "feed_lines"))
