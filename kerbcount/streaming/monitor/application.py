"""The monitor application: compute alerts, the running average and weather totals on one feed."""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import CONGESTION_THRESHOLD
from kerbcount.operators.feed import BATCH_SECONDS, to_wire, with_wire_fields
from kerbcount.operators.history import parse_history
from kerbcount.sources.tables import read_table
from kerbcount.streaming.app import FeedRunner, StreamApp
from kerbcount.streaming.lines import get_lateness
from kerbcount.streaming.monitor.alerts import ALERTS
from kerbcount.streaming.monitor.bulletins import BULLETINS, Bulletins
from kerbcount.streaming.monitor.weather import WINDOW_SECONDS
from kerbcount.streaming.replay import Replay

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Monitor:
    """The monitor's settings. Windows slide by one batch interval."""

    threshold: int = CONGESTION_THRESHOLD
    batch_seconds: int = BATCH_SECONDS
    window_seconds: int = WINDOW_SECONDS

    def start(self, app: StreamApp, feed: DataFrame) -> None:
        """Start one query that parses each line once and emits a bulletin per batch interval."""
        bulletins = Bulletins(**asdict(self), lateness=get_lateness(feed))
        bulletins.start(app, with_wire_fields(feed))

    def start_on_history(self, app: StreamApp, feed: DataFrame) -> None:
        """Start on a feed of history lines, converting their readings to the wire format."""
        self.start(
            app, to_wire(parse_history(feed)).unionByName(feed.filter("is_tick"))
        )

    def results(self, app: StreamApp) -> DataFrame:
        """Union the stored results into one table, with `kind` "alert", "average" or "window"."""
        alerts = app.read(ALERTS).select(
            F.lit("alert").alias("kind"),
            clock.next_time_boundary(
                "arrival_ts", self.batch_seconds * clock.SECOND
            ).alias("batch_end"),
            "line_id",
            "weather",
            "volume",
        )
        non_empty_batches = app.read(BULLETINS).filter(F.col("batch_records") > 0)
        averages = non_empty_batches.select(
            F.lit("average").alias("kind"),
            "batch_end",
            F.col("avg_volume").alias("volume"),
            "records",
        )
        windows = _window_totals(app).select(
            F.lit("window").alias("kind"),
            "batch_end",
            "weather",
            F.col("total_volume").alias("volume"),
        )
        return alerts.unionByName(averages, allowMissingColumns=True).unionByName(
            windows, allowMissingColumns=True
        )


def _window_totals(app: StreamApp) -> DataFrame:
    totals = F.inline(F.arrays_zip("weathers", "weather_volumes"))
    return app.read(BULLETINS).select(
        "batch_end", totals.alias("weather", "total_volume")
    )


def latest_average(app: StreamApp) -> tuple[int, int | None]:
    """Return the cumulative reading count and mean volume from the latest bulletin."""
    newest_first = app.read(BULLETINS).orderBy(F.desc("batch_end"))
    return tuple(newest_first.select("records", "avg_volume").first() or (0, None))


def summarize_by_weather(app: StreamApp) -> DataFrame:
    """Compute control totals per weather, which reveal missing or duplicate output rows."""
    alerts = app.read(ALERTS).groupBy("weather").agg(F.count("*").alias("alerts"))
    windows = (
        _window_totals(app)
        .groupBy("weather")
        .agg(
            F.count("*").alias("windows"), F.sum("total_volume").alias("window_volume")
        )
    )
    record_count, average = latest_average(app)
    return windows.join(alerts, "weather", "left").select(
        "weather",
        F.coalesce("alerts", F.lit(0)).alias("alerts"),
        "windows",
        "window_volume",
        F.lit(record_count).cast("long").alias("records"),
        F.lit(average).cast("long").alias("avg_volume"),
    )


def replay_history(lines: DataFrame, monitor: Monitor, replay: Replay) -> StreamApp:
    """Backfill history lines through the monitor, using `uploaded_ts` as the arrival time."""
    arrival_ts = F.col("uploaded_ts").alias("arrival_ts")
    feed_lines = lines.select("line_id", "station_id", arrival_ts, "value")
    app = replay.run(feed_lines, monitor.start_on_history, close_windows=True)
    log.info("History exhausted after %d records were sent", latest_average(app)[0])
    return app


def live_monitor(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Monitor the feed: alerts, the running average and weather totals, every 5 seconds."""
    monitor = Monitor()
    return monitor.results(
        runner.run_feed(spark, data_dir, monitor.start, close_windows=True)
    )


def monitor_batch_bulletin(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Report the alert count, running average and weather totals for each 5-second interval."""
    app = runner.run_feed(spark, data_dir, Monitor().start, close_windows=True)
    columns = [
        "batch_end",
        "alerts",
        "records",
        "avg_volume",
        "weathers",
        "weather_volumes",
    ]
    return app.read(BULLETINS).filter(F.size("weathers") > 0).select(*columns)


def live_monitor_restart(
    spark: SparkSession, data_dir: str, replay: Replay = Replay()
) -> DataFrame:
    """Exercise recovery: stop the monitor mid-feed, restart it, and summarize its outputs."""
    restart_replay = replace(replay, restart_after=replay.restart_after or [1])
    app = restart_replay.run_feed(spark, data_dir, Monitor().start, close_windows=True)
    return summarize_by_weather(app)


def history_replay_monitor(
    spark: SparkSession, data_dir: str, replay: Replay = Replay()
) -> DataFrame:
    """Backfill the stored history files through the three live analyses."""
    monitor = Monitor()
    history_lines = read_table(spark, data_dir, "history_lines")
    return monitor.results(replay_history(history_lines, monitor, replay))
