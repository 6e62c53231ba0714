"""Detect readings that fall far below their station's exponentially smoothed level (EWMA).

Smoothing can be parallelized because the error from a wrong initial level decays by a known factor
with every reading. Each batch is sorted and split evenly into segments, regardless of station
skew. Each segment is smoothed independently, seeded with its first volume. The levels of the few
candidate drops are then corrected using the actual final level of the previous segment.
"""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import MAX_PLAUSIBLE_VOLUME, is_plausible
from kerbcount.session import query_settings
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.lines import station_readings
from kerbcount.streaming.replay import Replay
from kerbcount.streaming.rules import StationRule

# Weight of the previous level in each EWMA update.
DECAY_FACTOR = 0.75

# After this many readings, a level's contribution has decayed below double precision.
_DECAY_HORIZON = 200

_MIN_ARRIVAL_TIME = -(2**63)

# Few rows of a batch survive filtering. Without coalescing, Spark would cache them with the
# original partition count and write a small file per partition.
_COALESCE_CACHED_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

DROPS = Output("sudden_drops")


@dataclass(frozen=True)
class SuddenDrops(StationRule):
    """Flag readings below `share` of the smoothed level when that level is at least `min_level`."""

    share: float = 0.5
    min_level: int = 1000

    output = DROPS
    memory = "level double"

    def start(self, app: StreamApp, feed: DataFrame) -> None:
        """Write each drop with the level just before it. Implausible volumes are ignored."""
        readings = station_readings(feed).where(is_plausible())
        arrival = clock.to_micros("arrival_ts").alias("at")
        with query_settings(app.spark, _COALESCE_CACHED_CONF):
            self.start_on(
                app, readings.select("station_id", arrival, "line_id", "volume")
            )

    def advance(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """Smooth each segment and resolve its initial level.

        The level saved in state is treated as the station's first reading.
        """
        sort_keys = ["station_id", "at", "line_id"]
        seed_rows = state.select(
            "station_id", F.lit(_MIN_ARRIVAL_TIME), F.lit(0), "level"
        )
        # Set the partition count explicitly, or Spark would coalesce into fewer, larger sorts.
        num_partitions = int(
            batch.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        df = (
            batch.union(seed_rows)
            .repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        df = df.withColumn("piece", F.monotonically_increasing_id())
        extra_ddl = "start double, weight double, before double, after double, ends_piece boolean"
        smooth = functools.partial(_smooth, share=self.share, min_level=self.min_level)
        return _add_entry_levels(
            df.mapInPandas(smooth, f"{df.schema.toDDL()}, {extra_ddl}")
        )

    def findings(self, processed: DataFrame) -> DataFrame:
        level = _correct_level(
            F.col("before"), F.col("weight"), F.col("start"), F.col("entry")
        )
        readings = processed.select(
            "line_id",
            "station_id",
            clock.from_micros("at").alias("arrival_ts"),
            F.col("volume").cast("int"),
            level.alias("level_before"),
        )
        is_drop = _is_drop(
            F.col("volume"), F.col("level_before"), self.share, self.min_level
        )
        return readings.where(is_drop)

    def remember(self, processed: DataFrame) -> DataFrame:
        weight = F.col("weight") * DECAY_FACTOR
        level = _correct_level(F.col("after"), weight, F.col("start"), F.col("entry"))
        return processed.where("is_latest").select("station_id", level.alias("level"))


def _is_drop(volume, level, share: float, min_level: int):
    """Evaluate the drop condition on either Spark columns or pandas Series."""
    return (level >= min_level) & (volume < share * level)


def _smooth(
    chunks: Iterable[pd.DataFrame], share: float, min_level: int
) -> Iterator[pd.DataFrame]:
    """Smooth each segment and yield its candidate drops and last row.

    A segment (`piece`) is one station's rows within a chunk. The levels `before` and `after` a
    reading assume an initial level of `start`, the segment's first volume. `weight` is the
    remaining weight of that initial level in `before`.
    """
    for pdf in chunks:
        segments = pdf.groupby("station_id")
        initial_level = segments["volume"].transform("first")
        ewma = (
            segments["volume"]
            .ewm(alpha=1 - DECAY_FACTOR, adjust=False)
            .mean()
            .droplevel(0)
        )
        pdf = pdf.assign(
            piece=segments["piece"].transform("first"),
            start=initial_level,
            weight=DECAY_FACTOR ** segments.cumcount(),
            before=ewma.shift().where(segments.cumcount() > 0, initial_level),
            after=ewma,
            ends_piece=segments.cumcount(ascending=False) == 0,
        )
        upper_bound = pdf["before"] + pdf["weight"] * MAX_PLAUSIBLE_VOLUME
        yield pdf[
            pdf["ends_piece"] | _is_drop(pdf["volume"], upper_bound, share, min_level)
        ]


def _correct_level(
    level: Column, weight: Column, assumed_start: Column, true_start: Column
) -> Column:
    return level + F.coalesce(weight * (true_start - assumed_start), F.lit(0.0))


def _add_entry_levels(smoothed: DataFrame) -> DataFrame:
    """Add each segment's true initial level (`entry`) and flag each station's last row `is_latest`.

    Readings whose `before` level has converged no longer depend on the initial level. Their
    partition key is salted so that a hot station's drops are not all sent to a single task.
    """
    level_before = F.col("before")
    is_segment_end = F.col("ends_piece")
    has_converged = (
        level_before - F.col("weight") * MAX_PLAUSIBLE_VOLUME == level_before
    )
    salted = smoothed.withColumn(
        "apart", F.when(has_converged & ~is_segment_end, F.col("line_id"))
    )
    salted_window = Window.partitionBy("station_id", "apart")
    ordered_window = salted_window.orderBy("piece", "ends_piece", F.desc("weight"))
    segment_ends = F.collect_list(
        F.when(is_segment_end, F.struct("after", "weight", "start"))
    )
    entry_level = F.aggregate(
        segment_ends.over(ordered_window.rowsBetween(-_DECAY_HORIZON, -1)),
        F.lit(None).cast("double"),
        lambda acc, x: _correct_level(
            x["after"], x["weight"] * DECAY_FACTOR, x["start"], acc
        ),
    )
    is_latest = is_segment_end & F.lead("piece").over(ordered_window).isNull()
    return salted.withColumns({"entry": entry_level, "is_latest": is_latest})


def stream_sudden_drops(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Detect possible blockages: readings below half of the station's smoothed recent volume."""
    return runner.run_feed(spark, data_dir, SuddenDrops().start).read(DROPS)
