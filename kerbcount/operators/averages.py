"""Average volume per key, and the keys with the highest and lowest average."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.functions.measures import truncated_mean


def average_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the count (`records`) and truncated mean (`avg_volume`) of `volume` per key."""
    return df.groupBy(*keys).agg(
        F.count("volume").alias("records"), truncated_mean("volume").alias("avg_volume")
    )


def totals_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `records` and `total_volume` per key. Unlike averages, these can be re-aggregated."""
    return df.groupBy(*keys).agg(
        F.count("volume").alias("records"), F.sum("volume").alias("total_volume")
    )


def rollup_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate the output of `totals_by` at the same or a coarser grain."""
    return totals.groupBy(*keys).agg(
        F.sum("records").alias("records"), F.sum("total_volume").alias("total_volume")
    )


def find_extremes(
    averages: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Find the keys with the highest and the lowest `avg_volume`, overall or within groups.

    Returns `keys` (the key count), `highest`, `highest_avg`, `lowest` and `lowest_avg`. Ties for
    either extreme are broken by the smallest key. Empty input produces no rows.
    """
    average = F.col("avg_volume")
    extremes = averages.groupBy(*within).agg(
        F.count("*").alias("keys"),
        F.min_by(key, F.struct(-average, key)).alias("highest"),
        F.max(average).alias("highest_avg"),
        F.min_by(key, F.struct(average, key)).alias("lowest"),
        F.min(average).alias("lowest_avg"),
    )
    return extremes.filter(F.col("keys") > 0)
