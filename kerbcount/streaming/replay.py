"""Replay a stored table of lines through streaming queries, in order of arrival.

A stored table is unordered, so it is first partitioned into arrival time ranges with roughly equal
row counts, which needs no shuffle. The partitions are then moved one at a time into the queries'
source folder, and each becomes one micro-batch that is read in parallel.
"""

import math
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.operators.feed import BATCH_SECONDS
from kerbcount.session import query_settings
from kerbcount.sources import storage
from kerbcount.sources.tables import read_table
from kerbcount.streaming.app import StartQueries, StreamApp
from kerbcount.streaming.lines import as_feed, with_ticks

# How far to advance event time past the last line in order to close every window.
_FINAL_TICK_DELAY = 365 * clock.DAY

# Below this many lines, the overhead of opening a file or state partition outweighs the benefit.
_MIN_LINES_PER_TASK = 80_000

# Every task of a stateful query reports a metric for every state partition, so the overhead is
# quadratic in the partition count. A longer feed gets more batches instead of more partitions.
_MAX_PARTITIONS_PER_CORE = 4


@dataclass(frozen=True)
class Replay:
    """Configures and runs a replay. These options do not affect the results.

    Attributes:
        folder: stores the staged lines, state and results, so that rerunning the same replay
            resumes where it stopped. By default a new folder is used and the lines are not kept.
        min_batches: the minimum number of micro-batches, given enough distinct arrival times.
        lines_per_core: the maximum number of lines per core in an average micro-batch.
        restart_after: counts of delivered batches after which the queries are restarted.
        echo: an optional callback that also receives every message.
    """

    folder: str | None = None
    min_batches: int = 3
    lines_per_core: int = 3_000_000
    restart_after: Collection[int] = ()
    echo: Callable[[str], None] | None = None

    def run(
        self, lines: DataFrame, start: StartQueries, close_windows: bool = False
    ) -> StreamApp:
        """Replay `lines` through the queries of `start`, and return the stopped app for reading.

        Event time stops at the last arrival, unless `close_windows` advances it until all open
        windows and sessions have been emitted.
        """
        spark = lines.sparkSession
        folder = self.folder or storage.work_folder(spark, "stream")
        root_ctx = (
            nullcontext(folder)
            if self.folder
            else storage.scratch_folder(spark, "replay")
        )
        extent = _Extent.of(lines)
        max_batch_size = spark.sparkContext.defaultParallelism * self.lines_per_core
        num_batches = max(self.min_batches, math.ceil(extent.lines / max_batch_size))
        batched = _split_into_batches(lines, extent, num_batches, close_windows)
        batch_size = extent.lines // num_batches

        with root_ctx as root, StreamApp(
            spark, folder, trigger_seconds=0, echo=self.echo
        ) as app:
            staging_folder = _staging_folder(spark, root, extent)
            source_folder = f"{root}/inbox"
            storage.make_folder(spark, source_folder)
            reader = spark.readStream.schema(batched.drop("batch").schema)
            feed = as_feed(
                reader.parquet(source_folder, recursiveFileLookup=True),
                lateness_seconds=0,
            )

            def restart_queries() -> None:
                app.stop()
                with query_settings(spark, _replay_settings(spark, batch_size)):
                    start(app, feed)
                app.catch_up()

            pending_batches = _stage_batches(batched, staging_folder, batch_size)
            restart_queries()
            for batch in pending_batches:
                if batch in self.restart_after:
                    restart_queries()
                storage.move(
                    spark, f"{staging_folder}/batch={batch}", f"{source_folder}/{batch}"
                )
                app.catch_up()
        return app

    def run_feed(
        self,
        spark: SparkSession,
        data_dir: str,
        start: StartQueries,
        close_windows: bool = False,
    ) -> StreamApp:
        """Replay the stored sensor feed. See `run`."""
        return self.run(read_table(spark, data_dir, "feed_lines"), start, close_windows)


class _Extent(NamedTuple):
    """The first and last arrival times in microseconds, and the line count."""

    first: int
    last: int
    lines: int

    @classmethod
    def of(cls, lines: DataFrame) -> "_Extent":
        bounds = [
            F.coalesce(clock.to_micros(fn("arrival_ts")), F.lit(0))
            for fn in (F.min, F.max)
        ]
        return cls(*lines.agg(*bounds, F.count("*")).first())


def _split_into_batches(
    lines: DataFrame, extent: _Extent, num_batches: int, close_windows: bool
) -> DataFrame:
    """Assign each line a `batch` index, and add one tick per batch."""
    starts = _batch_starts(lines, extent, num_batches)
    # The final tick gets its own batch, so no line is processed after it. It is sent twice, because
    # a watermark takes effect one batch after the row that advanced it.
    tick_times = [
        *starts,
        *[extent.last + _FINAL_TICK_DELAY] * (2 if close_windows else 0),
    ]
    indexed = lines.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(tick_times))
    )
    ticks = indexed.select("pos", clock.from_micros("col")).toDF("batch", "arrival_ts")
    batch_index = _bucket_index(F.col("at"), starts, 0, len(starts))
    with_micros = lines.withColumn("at", clock.to_micros("arrival_ts"))
    return with_ticks(with_micros.withColumn("batch", batch_index).drop("at"), ticks)


def _batch_starts(lines: DataFrame, extent: _Extent, num_batches: int) -> list[int]:
    """Return start times that split the lines into batches of roughly equal size.

    Each is aligned to a batch interval boundary if that moves only a small share of the lines.
    """
    if num_batches == 1 or not extent.lines:
        return [extent.first]
    percentages = [i / (2 * num_batches) for i in range(2, 2 * num_batches)]
    offsets = F.percentile_approx(
        clock.to_micros("arrival_ts") - extent.first, percentages, 50 * num_batches
    )
    quantiles = [extent.first + offset for offset in lines.agg(offsets).first()[0]]
    interval = BATCH_SECONDS * clock.SECOND
    starts = {extent.first}
    for batch_max, next_batch_median in zip(quantiles[::2], quantiles[1::2]):
        boundary = (batch_max // interval + 1) * interval
        starts.add(
            min(
                boundary if boundary <= next_batch_median else batch_max + 1,
                extent.last,
            )
        )
    return sorted(starts)


def _bucket_index(time: Column, starts: Sequence[int], low: int, high: int) -> Column:
    """Binary search starts[low:high] for the index of the last start at or before `time`."""
    if high - low == 1:
        return F.lit(low)
    middle = (low + high) // 2
    left_branch = F.when(
        time < starts[middle], _bucket_index(time, starts, low, middle)
    )
    return left_branch.otherwise(_bucket_index(time, starts, middle, high))


def _staging_folder(spark: SparkSession, root: str, extent: _Extent) -> str:
    """Return a staging path keyed by `extent`, so a replay is not resumed with different input."""
    extent_key = "_".join(map(str, extent))
    if storage.partition_values(spark, f"{root}/staged", "extent") not in (
        [],
        [extent_key],
    ):
        raise ValueError(f"{root} holds the replay of other lines; use a new folder")
    return f"{root}/staged/extent={extent_key}"


def _stage_batches(batched: DataFrame, folder: str, batch_size: int) -> list[int]:
    """Write the batches unless they are already staged, and return the pending batch indices.

    Each batch gets one file per core, even if all its lines come from one input file.
    """
    spark = batched.sparkSession
    if not storage.is_complete(spark, folder):
        max_records = max(
            batch_size // spark.sparkContext.defaultParallelism, _MIN_LINES_PER_TASK
        )
        writer = storage.writer_with_success_marker(batched).option(
            "maxRecordsPerFile", max_records
        )
        writer.partitionBy("batch").parquet(folder)
    return sorted(map(int, storage.partition_values(spark, folder, "batch")))


def _replay_settings(spark: SparkSession, batch_size: int) -> dict[str, str]:
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    limit = min(
        max(cores, batch_size // _MIN_LINES_PER_TASK), cores * _MAX_PARTITIONS_PER_CORE
    )
    return {
        # Spark never coalesces state partitions, and commits each of them in every batch.
        "spark.sql.shuffle.partitions": str(min(configured, limit)),
        # The next batch is always ready, so a no-data batch just for the watermark is unnecessary.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
