"""As-of join: match each row to the most recent row of another table with the same join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    tolerance: int,
    slot_length: int = 10 * clock.SECOND,
) -> DataFrame:
    """Add to each left row the `value_cols` of the latest right row at or before its `time_col`.

    A match is at most `tolerance` microseconds old. Timestamp ties are broken by the largest
    `value_cols`. Unmatched rows, including those with a null key, get nulls.

    Left-right row pairs are never generated. Both sides are bucketed into short time slots that are
    sorted independently, which spreads a skewed key across many tasks. Only slots with a left row
    are sorted, with right rows deduplicated by timestamp. A right row between two such slots is
    assigned to the start of the later one. Each slot is seeded with the latest preceding right row,
    taken from a summary with one row per key and slot. The full right side is read and shuffled
    only once.
    """
    slot = clock.floor_div("at", slot_length)
    left_rows = left.withColumn("at", clock.to_micros(time_col)).select(
        key, slot.alias("slot"), "at", F.struct(*left.columns).alias("asker")
    )
    right_cols = [F.col(name).alias(f"right_{name}") for name in value_cols]
    right_rows = (
        right.filter(F.col(key).isNotNull())
        .withColumn("at", clock.to_micros(time_col))
        .select(key, "at", *right_cols)
    )
    match = F.struct("at", *[F.col(f"right_{name}").alias(name) for name in value_cols])
    candidates = (
        _with_next_slot(right_rows, left_rows, key, tolerance, slot_length)
        .withColumn("match", match)
        .groupBy(key, "slot", F.greatest("at", F.col("slot") * slot_length).alias("at"))
        .agg(F.max("match").alias("match"))
    )
    slotted = left_rows.unionByName(candidates, allowMissingColumns=True)

    preceding_slots = (
        Window.partitionBy(key)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        slotted.groupBy(key, "slot")
        .agg(F.max("match").alias("match"))
        .withColumn("match", F.max("match").over(preceding_slots))
        .select(key, "slot", "match.at", "match")
    )

    timeline = slotted.unionByName(seeds, allowMissingColumns=True)
    latest_match = F.max("match").over(Window.partitionBy(key, "slot").orderBy("at"))
    matched = timeline.withColumn("match", latest_match)
    valid_match = F.when(F.col("at") - F.col("match.at") <= tolerance, F.col("match"))
    matched_cols = [valid_match[name].alias(name) for name in value_cols]
    return matched.filter(F.col("asker").isNotNull()).select("asker.*", *matched_cols)


def _with_next_slot(
    right_rows: DataFrame,
    left_rows: DataFrame,
    key: str,
    tolerance: int,
    slot_length: int,
) -> DataFrame:
    """Assign each right row to the next `slot` with a left row, or drop it if beyond `tolerance`.

    The slots' lookback ranges do not overlap, so no row is duplicated. The range join is binned by
    key and period, which limits the ranges compared and lets Spark split a skewed period.
    """
    period_length = max(tolerance, slot_length)
    slot_start = F.col("slot") * slot_length
    previous_end = F.lag("until").over(Window.partitionBy(key).orderBy("slot"))
    period_bounds = [
        clock.floor_div(bound, period_length)
        for bound in (F.col("since"), F.col("until") - 1)
    ]
    ranges = (
        left_rows.select(key, "slot")
        .distinct()
        .withColumn("until", slot_start + slot_length)
        .withColumn("since", F.greatest(slot_start - tolerance, previous_end))
        .withColumn("period", F.explode(F.sequence(*period_bounds)))
    )
    right_binned = right_rows.withColumn("period", clock.floor_div("at", period_length))
    # A shuffle hash join holds one partition of ranges per task and avoids sorting the right rows.
    joined = right_binned.join(ranges.hint("shuffle_hash"), [key, "period"])
    return joined.filter("since <= at AND at < until")
