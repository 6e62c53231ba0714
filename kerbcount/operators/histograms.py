"""Exact order statistics and outlier clipping on volume histograms.

A histogram has one row per group and distinct `volume`, with its count in `records`. Map-side
aggregation keeps it small, even for a skewed station with a million times as many readings.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbcount.functions.measures import truncated_div
from kerbcount.sources.storage import materialize, scratch_folder

# Number of clipping passes that share one shuffle before the results are materialized.
_PASSES_PER_JOB = 4
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"

# Maximum group size for which the values are collected into an in-memory array.
_MAX_LISTED_ROWS = 10_000


def histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows of each group by `volume`."""
    return df.groupBy(*keys, "volume").agg(F.count("*").alias("records"))


def exact_percentiles(
    bins: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return `records`, `total_volume` and a `p<percent>` column for each percentile, per group.

    Uses the nearest-rank method: the smallest volume with at least that percentage of the records
    at or below it.
    """
    running_window = Window.partitionBy(*keys).orderBy("volume")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = bins.withColumns(
        {
            "so_far": F.sum("records").over(running_window),
            "in_all": F.sum("records").over(full_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_rank = F.col("so_far") * 100 >= F.col("in_all") * percent
        return F.min(F.when(meets_rank, F.col("volume"))).alias(f"p{percent}")

    return cumulative.groupBy(*keys).agg(
        *_total_aggregates(), *map(percentile, percents)
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the exact median of each measure per group, ignoring nulls.

    For an even count, the two middle values are averaged.

    Spark's built-in median holds all of a group's values in memory, regardless of size. Histograms
    avoid that, but explode each row of a small group into one row per measure. Group sizes are
    therefore computed first: small groups use in-memory arrays, and large groups use histograms.
    """
    df = df.select(*keys, *[F.col(name).cast("double") for name in measures])
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("records"))
    large_groups = materialize(
        group_sizes.filter(F.col("records") > _MAX_LISTED_ROWS).select(*keys)
    )
    join_cond = [df[key].eqNullSafe(large_groups[key]) for key in keys]
    small_medians = _window_medians(
        df.join(large_groups, join_cond, "left_anti"), keys, measures
    )
    large_medians = _histogram_medians(
        df.join(large_groups, join_cond, "left_semi"), keys, measures
    )
    return small_medians.unionByName(large_medians)


def sigma_clip(bins: DataFrame, keys: Sequence[str], sigmas: int = 3) -> DataFrame:
    """Iteratively remove volumes more than `sigmas` standard deviations from their group's mean.

    Returns the `records`, `total_volume`, `min_volume` and `max_volume` retained per group, and the
    `removed` count. Converged groups are excluded from later iterations, which keeps those small.
    """
    group_window = Window.partitionBy(*keys)
    active_bins = bins.withColumn("at_first", F.sum("records").over(group_window))
    converged = []
    with scratch_folder(bins.sparkSession, "clipping") as scratch_dir:
        while not converged or not active_bins.isEmpty():
            for _ in range(_PASSES_PER_JOB):
                active_bins = _clip_once(active_bins, keys, sigmas)
            clipped = materialize(
                _collapse_converged_groups(active_bins, keys), scratch_dir
            )
            converged.append(clipped.filter(F.col("volume").isNull()))
            active_bins = clipped.filter(F.col("volume").isNotNull())

        summary = functools.reduce(DataFrame.unionByName, converged)
        removed_count = F.col("at_first") - F.col("records")
        return materialize(
            summary.withColumn("removed", removed_count).drop("at_first", "volume")
        )


def _total_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        F.sum(F.col("records") * F.col("volume")).alias("total_volume"),
    ]


def _window_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute medians in one shuffle, using a window that buffers one group at a time."""
    group_window = Window.partitionBy(*keys).orderBy(*keys)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    arrays = [
        F.sort_array(F.collect_list(name).over(full_window)).alias(name)
        for name in measures
    ]
    collected = df.select(
        *keys, *arrays, F.row_number().over(group_window).alias("place")
    )

    def median(name: str) -> Column:
        size = F.size(name)
        lower, upper = (
            F.get(name, truncated_div(end, F.lit(2))) for end in (size - 1, size)
        )
        midpoint = F.when(lower == upper, lower).otherwise((lower + upper) / 2)
        # Adding zero normalizes -0.0 to 0.0, matching the histogram implementation.
        return (midpoint + 0.0).alias(name)

    return collected.filter(F.col("place") == 1).select(*keys, *map(median, measures))


def _histogram_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute medians from value counts, aggregating map-side and sorting only distinct values."""
    unpivoted = df.select(
        *keys, F.posexplode(F.array(*measures)).alias("measure", "value")
    )
    bins = unpivoted.groupBy(*keys, "measure", "value").agg(
        F.count("value").alias("records")
    )
    running_window = Window.partitionBy(*keys, "measure").orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_offset = 2 * F.sum("records").over(running_window) - F.sum("records").over(
        full_window
    )
    median_bins = bins.withColumn("surplus", rank_offset).filter(
        "surplus BETWEEN 0 AND 2 * records"
    )
    medians = [
        F.avg(F.when(F.col("measure") == index, F.col("value"))).alias(name)
        for index, name in enumerate(measures)
    ]
    return median_bins.groupBy(*keys).agg(*medians)


def _clip_once(bins: DataFrame, keys: Sequence[str], sigmas: int) -> DataFrame:
    """One pass, in whole numbers so that a volume exactly on the limit stays."""
    group_window = Window.partitionBy(*keys)
    volume = F.col("volume")
    weighted_volume = F.col("records") * volume
    moments = {
        "n": F.sum("records").over(group_window),
        "total": F.sum(weighted_volume).over(group_window),
        "squares": F.sum(weighted_volume.cast(_EXACT_DECIMAL_TYPE) * volume).over(
            group_window
        ),
    }
    n, total, sum_squares = (F.col(name).cast(_EXACT_DECIMAL_TYPE) for name in moments)
    scaled_deviation = n * volume - total
    is_inlier = scaled_deviation * scaled_deviation <= sigmas**2 * (
        n * sum_squares - total * total
    )
    return bins.withColumns(moments).filter(is_inlier)


def _collapse_converged_groups(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group that the last pass left unchanged into one row with a null `volume`."""
    was_clipped = F.sum("records").over(Window.partitionBy(*keys)) < F.col("n")
    return (
        bins.withColumn("bin", F.when(was_clipped, F.col("volume")))
        .groupBy(*keys, "at_first", "bin")
        .agg(
            *_total_aggregates(),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
        )
        .withColumnRenamed("bin", "volume")
    )
