"""Run streaming analyses on a live feed: text files dropped into a folder, or lines over TCP.

Live arrivals are timestamped in UTC, which like the stored feed's clock has no daylight saving.
"""

import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.sources.sockets import Gateway, Receiver
from kerbcount.sources.storage import is_local, make_folder
from kerbcount.sources.tables import SCHEMAS
from kerbcount.streaming.app import Output, StartQueries, StreamApp
from kerbcount.streaming.lines import as_feed, with_ticks

# Allowed delay between a receiver timestamping a line and the line appearing on shared storage.
LANDING_SECONDS = 10

LATE_LINES = Output("late_lines")

_POLL_SECONDS = 0.2


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from new text files in a folder, using the batch timestamp as `arrival_ts`."""
    make_folder(spark, folder)
    null_id = F.lit(None).cast("long")
    return spark.readStream.text(folder).select(
        null_id.alias("line_id"), null_id.alias("station_id"), _batch_time(), "value"
    )


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Parquet files with the `feed_lines` schema from a landing folder."""
    make_folder(spark, folder)
    return spark.readStream.schema(SCHEMAS["feed_lines"]).parquet(folder)


def live_feed(lines: DataFrame, lateness_seconds: int = 0) -> DataFrame:
    """Build a feed from a stream of lines, with ticks that advance event time while it is idle."""
    ticks = lines.sparkSession.readStream.format("rate").load(
        rowsPerSecond=1, numPartitions=1
    )
    return as_feed(with_ticks(lines, ticks.select(_batch_time())), lateness_seconds)


def start_on_landed_lines(
    app: StreamApp, folder: str, start: StartQueries, lateness_seconds: int
) -> None:
    """Start queries on landed lines, plus one to store late lines that windows may have missed."""
    lines = landed_lines(app.spark, folder)
    start(app, live_feed(lines, lateness_seconds))
    landed = lines.withColumn(
        "landed_ts", clock.from_instant("_metadata.file_modification_time")
    )
    delay = clock.to_micros("landed_ts") - clock.to_micros("arrival_ts")
    app.write(LATE_LINES, landed.filter(delay > lateness_seconds * clock.SECOND))


def run_on_pending_files(app: StreamApp, folder: str, start: StartQueries) -> None:
    """Process the text files that the app has not seen yet, then stop. Suits scheduled runs."""
    with app:
        start(
            app,
            as_feed(
                text_lines(app.spark, folder).withColumn("is_tick", F.lit(False)), 0
            ),
        )
        app.catch_up()


def run_live(app: StreamApp, feed: DataFrame, start: StartQueries) -> None:
    """Run the queries of `start` until the app is stopped. If one fails, stop all and raise."""
    with app:
        start(app, feed)
        _wait_until_stopped(app)


@dataclass(frozen=True)
class Follow:
    """Runs a streaming job in `app` on new files in a landing folder, instead of on a replay."""

    feed_folder: str
    app: StreamApp
    lateness_seconds: int = LANDING_SECONDS

    def run_feed(
        self,
        spark: SparkSession,
        data_dir: str,
        start: StartQueries,
        close_windows: bool = False,
    ) -> StreamApp:
        """Run until the app stops. The stored feed is not read; wall-clock time closes windows."""
        with self.app:
            start_on_landed_lines(
                self.app, self.feed_folder, start, self.lateness_seconds
            )
            _wait_until_stopped(self.app)
        return self.app


def run_on_sockets(
    app: StreamApp,
    gateways: Sequence[Gateway],
    start: StartQueries,
    receiver: Receiver = Receiver(),
    lateness_seconds: int = LANDING_SECONDS,
) -> None:
    """Run like `run_live` on the gateways' lines, landing them in the app's `received` folder."""
    landing_folder = f"{app.folder}/received"
    job_tag = f"receivers-{uuid.uuid4().hex}"
    sc = app.spark.sparkContext
    if is_local(app.spark) and sc.defaultParallelism <= len(gateways):
        raise ValueError(
            "Each gateway occupies a core, and none would be left for the queries"
        )

    def run_receiver() -> None:
        sc.addJobTag(job_tag)
        receiver.run(app.spark, gateways, landing_folder)

    with app, ThreadPoolExecutor(max_workers=1) as pool:
        start_on_landed_lines(app, landing_folder, start, lateness_seconds)
        receiver_future = pool.submit(run_receiver)
        try:
            while app.is_running():
                if receiver_future.done():
                    receiver_future.result()
                time.sleep(_POLL_SECONDS)
        finally:
            while not receiver_future.done():
                sc.cancelJobsWithTag(job_tag)
                wait([receiver_future], _POLL_SECONDS)


def _wait_until_stopped(app: StreamApp) -> None:
    while app.is_running():
        time.sleep(_POLL_SECONDS)


def _batch_time() -> Column:
    return clock.from_instant(F.current_timestamp()).alias("arrival_ts")
