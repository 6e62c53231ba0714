"""Running totals over a whole table, without a single-partition sort."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MAX_SINGLE_TASK_ROWS = 50_000


def with_running_totals(
    df: DataFrame, time_col: str, totals: Mapping[str, str], max_rows: float = math.inf
) -> DataFrame:
    """Add cumulative sums ordered by `time_col`; `totals` maps output columns to source columns.

    Days are summed in parallel, and only the daily totals are shuffled to a single partition.
    If `max_rows`, an upper bound on the row count, is small enough, one global window is used.
    """
    if max_rows <= _MAX_SINGLE_TASK_ROWS:
        global_window = Window.orderBy(time_col)
        return df.withColumns(
            {name: F.sum(src).over(global_window) for name, src in totals.items()}
        )

    df = df.withColumn("day", F.col(time_col).cast("date"))
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_window = Window.partitionBy("day").orderBy(time_col)

    daily_totals = df.groupBy("day").agg(
        *[F.sum(src).alias(name) for name, src in totals.items()]
    )
    offsets = [
        F.coalesce(F.sum(name).over(prior_days_window), F.lit(0)).alias(name)
        for name in totals
    ]
    running = {
        name: F.col(name) + F.sum(src).over(day_window) for name, src in totals.items()
    }

    # An inner join would add a null filter to one side, and Spark would then compute `df` twice.
    return (
        df.join(daily_totals.select("day", *offsets), "day", "left")
        .withColumns(running)
        .drop("day")
    )
