"""Tests for the incremental output and failure recovery of the streaming queries."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kerbcount.catalog import jobs
from kerbcount.sources.tables import SCHEMAS
from kerbcount.sources.versioned import AppendTable
from kerbcount.streaming.app import StreamApp
from kerbcount.streaming.feed import landing, sensor_time
from kerbcount.streaming.lines import as_feed
from kerbcount.streaming.monitor.alerts import start_alerts
from kerbcount.streaming.monitor.application import (
    Monitor,
    latest_average,
    live_monitor,
)
from kerbcount.streaming.monitor.average import running_average
from kerbcount.streaming.monitor.bulletins import BULLETINS, PANES
from kerbcount.streaming.monitor.weather import start_weather_totals
from kerbcount.streaming.replay import Replay
from kerbcount.streaming.stations.cooldown import NOTIFICATIONS, Cooldown
from kerbcount.streaming.stations.drops import DROPS, SuddenDrops
from kerbcount.streaming.stations.silence import SILENCES, Silences
from kerbcount.streaming.stations.status import STATUS, start_status
from tests.support import NOON, feed_rows, query, rows, read_folder_text, write_tables

# One reading per batch. The sensor timestamps are hours apart, which must not affect windowing.
DEMO_FEED = feed_rows(
    (1, 0, "2026-01-01 08:00:00,Rain,8500"),
    (1, 5, "2026-01-01 09:00:00,Clear,4200"),
    (1, 10, "2026-01-01 10:00:00,Clouds,6100"),
    (1, 15, "2026-01-01 11:00:00,Snow,3800"),
    (1, 20, "2026-01-01 12:00:00,Fog,7200"),
)


def after(seconds):
    return NOON + timedelta(seconds=seconds)


class FeedHarness:
    """Test harness that writes lines to a file source and restarts the queries on each delivery."""

    def __init__(self, spark, folder, start, lateness=0):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.lateness = lateness
        (folder / "inbox").mkdir()

    def deliver(self, lines, checkpoint="app"):
        if lines:
            write_tables(
                self.folder / "inbox" / str(lines[0]["line_id"]), feed_lines=lines
            )
        stream = self.spark.readStream.schema(SCHEMAS["feed_lines"]).parquet(
            str(self.folder / "inbox"),
            recursiveFileLookup=True,
            pathGlobFilter="feed_lines.*",
        )
        with StreamApp(
            self.spark, str(self.folder / checkpoint), trigger_seconds=0
        ) as app:
            self.start(
                app, as_feed(stream.withColumn("is_tick", F.lit(False)), self.lateness)
            )
            app.catch_up()
        return app


@pytest.fixture(scope="module")
def demo(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("demo")
    data_dir = write_tables(folder / "tables", feed_lines=DEMO_FEED)
    replay = Replay(str(folder / "app"), min_batches=5, restart_after=[2])

    def start(app, feed):
        Monitor().start(app, feed)
        start_weather_totals(app, feed)

    return replay.run_feed(spark, data_dir, start, close_windows=True), folder / "app"


def test_alert_is_formatted_and_emitted_in_same_batch_as_reading(spark, tmp_path):
    folder = tmp_path / "app"
    data_dir = write_tables(tmp_path, feed_lines=DEMO_FEED)
    Replay(str(folder), min_batches=5, restart_after=[2]).run_feed(
        spark, data_dir, start_alerts
    )
    assert read_folder_text(folder / "messages" / "alerts" / "version=0") == (
        "\n"
        "+--------------------------------------+\n"
        "|       ** CONGESTION ALERT **         |\n"
        "+--------------------------------------+\n"
        "|  Time    : 2026-01-01 08:00:00       |\n"
        "|  Weather : Rain                      |\n"
        "|  Volume  : 8500                      |\n"
        "+--------------------------------------+\n"
    )
    batches = [
        read_folder_text(folder / "messages" / "alerts" / f"version={n}")
        for n in range(5)
    ]
    assert [text.count("ALERT") for text in batches] == [1, 0, 1, 0, 1]


def test_complete_bulletin_is_emitted_in_same_batch_as_readings(demo):
    _, folder = demo
    assert read_folder_text(
        folder / "messages" / "bulletins" / "version=2"
    ).splitlines()[6:] == [
        "|  Volume  : 6100                      |",
        "+--------------------------------------+",
        "[STATS] Running Average Traffic : 6266 vehicles/hour  (total processed: 3 records)",
        "[WEATHER] Traffic by condition (last 30 s):",
        "  Clear                -> 4200 vehicles",
        "  Clouds               -> 6100 vehicles",
        "  Rain                 -> 8500 vehicles",
    ]
    assert read_folder_text(folder / "messages" / "bulletins").count("[WEATHER]") == 10


def test_running_average_persists_across_restart(demo):
    app, _ = demo
    averages = (
        app.read(BULLETINS).filter("batch_records > 0").select("records", "avg_volume")
    )
    assert rows(averages) == [(1, 8500), (2, 6350), (3, 6266), (4, 5650), (5, 5960)]


def test_state_eviction_preserves_running_total(demo):
    app, _ = demo
    assert app.read(PANES).count() <= 2
    assert latest_average(app) == (5, 5960)


def test_each_non_empty_window_has_one_heading(demo):
    _, folder = demo
    text = read_folder_text(folder / "messages" / "weather_totals")
    prefix, *windows = text.split("[WEATHER] Traffic by condition (last 30 s):\n")
    assert prefix == ""
    assert [window.count("\n") for window in windows] == [1, 2, 3, 4, 5, 5, 4, 3, 2, 1]
    assert windows[1].splitlines() == [
        "  Clear                -> 4200 vehicles",
        "  Rain                 -> 8500 vehicles",
    ]


def test_running_average_is_emitted_every_batch_from_first_reading(spark, tmp_path):
    lines = feed_rows(
        (1, 0, "junk"), (1, 5, "t,Fog,-7"), (1, 10, "t,Fog,2"), (1, 15, None)
    )
    messages = []
    replay = Replay(min_batches=4, echo=messages.append)
    running_average(spark, write_tables(tmp_path, feed_lines=lines), replay)
    assert messages == [
        "[STATS] Running Average Traffic : -7 vehicles/hour  (total processed: 1 records)",
        "[STATS] Running Average Traffic : -2 vehicles/hour  (total processed: 2 records)",
        "[STATS] Running Average Traffic : -2 vehicles/hour  (total processed: 2 records)",
    ]


def test_restart_reads_only_new_input_and_new_checkpoint_reads_all(spark, tmp_path):
    def count_input_rows(app):
        return sum(
            batch.numInputRows for batch in app.queries[BULLETINS.name].recentProgress
        )

    harness = FeedHarness(spark, tmp_path, Monitor().start)
    harness.deliver(DEMO_FEED[:2])
    resumed = harness.deliver(DEMO_FEED[2:])
    fresh = harness.deliver([], checkpoint="other")
    assert (count_input_rows(resumed), count_input_rows(fresh)) == (3, 5)
    assert latest_average(resumed) == latest_average(fresh) == (5, 5960)


def test_reusing_replay_folder_with_different_input_raises(spark, sample_dir, demo):
    _, folder = demo
    with pytest.raises(ValueError, match="other lines"):
        live_monitor(spark, sample_dir, Replay(str(folder)))


def test_batch_count_scales_with_feed_size(spark, tmp_path):
    num_lines = 4 * spark.sparkContext.defaultParallelism
    lines = feed_rows(*[(1, second, "t,Fog,1") for second in range(num_lines)])
    replay = Replay(min_batches=1, lines_per_core=1)
    app = replay.run_feed(
        spark, write_tables(tmp_path, feed_lines=lines), landing.start_landing
    )
    assert app.table(landing.READINGS).versions() == [0, 1, 2, 3]
    assert app.read(landing.READINGS).count() == num_lines


def test_batch_sizes_stay_balanced_with_outlier_arrival_time(spark, tmp_path):
    lines = feed_rows(*[(1, n / 100, "x") for n in range(999)], (1, 365 * 86_400, "x"))
    sizes = []

    def start(app, feed):
        app.each_batch(
            "sizes", feed.filter("NOT is_tick"), lambda df, _: sizes.append(df.count())
        )

    data_dir = write_tables(tmp_path, feed_lines=lines)
    Replay(min_batches=10).run_feed(spark, data_dir, start, close_windows=True)
    assert sum(sizes) == 1000 and max(sizes) <= 160
    assert sizes[10:] == [0, 0]


def test_out_of_order_input_matches_replay_results(spark, tmp_path):
    def start(app, feed):
        Monitor().start(app, feed)
        Silences().start(app, feed)

    # Station 1 resumes at 598 seconds, but its line is delivered after a later one from station 3.
    deliveries = [[(1, 0, 10), (2, 6, 100)], [(3, 4, 1000)]]
    deliveries += [[(3, 605, 1)], [(1, 598, 1), (4, 700, 1)]]
    lines = feed_rows(
        *[(s, sec, f"t,Fog,{volume}") for s, sec, volume in sum(deliveries, [])]
    )
    harness = FeedHarness(spark, tmp_path, start, lateness=10)
    pending_lines = iter(lines)
    for delivery in deliveries:
        app = harness.deliver([next(pending_lines) for _ in delivery])

    averages = rows(app.read(BULLETINS).select("batch_end", "records", "avg_volume"))
    assert averages[:2] == [(after(5), 2, 505), (after(10), 3, 370)]
    assert rows(app.read(SILENCES)) == [(2, after(6), None), (3, after(4), after(605))]
    replayed = Replay().run_feed(
        spark, write_tables(tmp_path / "all", feed_lines=lines), start
    )
    assert rows(app.read(SILENCES)) == rows(replayed.read(SILENCES))
    assert rows(Monitor().results(app)) == rows(Monitor().results(replayed))


@pytest.mark.parametrize("rule", [Cooldown(), SuddenDrops(), Silences()])
def test_rule_reads_each_batch_once(spark, tmp_path, rule):
    (query,) = (
        FeedHarness(spark, tmp_path, rule.start).deliver(DEMO_FEED).queries.values()
    )
    assert sum(batch.numInputRows for batch in query.recentProgress) == len(DEMO_FEED)


def test_cooldown_splits_skewed_station_across_tasks(spark):
    alert_exprs = ["id DIV 86400 AS station_id", "id * 1000000 AS at", "id AS line_id"]
    alerts = spark.range(86_400).selectExpr(*alert_exprs, "7000 AS volume")
    empty_state_df = spark.createDataFrame([], f"station_id bigint, {Cooldown.memory}")
    segments = Cooldown().stretches(alerts, empty_state_df)
    assert tuple(segments.agg(F.count("*"), F.max(F.size("groups"))).first()) == (
        24,
        3600,
    )


def test_hourly_aggregates_update_after_each_batch(spark, tmp_path):
    harness = FeedHarness(spark, tmp_path, sensor_time.start_sensor_hours)
    volume_by_sec = {0: 10, 9: 21, 4000: 5}
    lines = feed_rows(
        *[(1, sec, f"{NOON},Fog,{volume}") for sec, volume in volume_by_sec.items()]
    )
    assert rows(harness.deliver(lines[:1]).read(sensor_time.HOURS)) == [
        (1, NOON, 1, 0, 0, 10)
    ]
    assert rows(harness.deliver(lines[1:]).read(sensor_time.HOURS)) == [
        (1, NOON, 2, 1, 0, 15)
    ]


def test_running_average_includes_reading_behind_watermark(spark, tmp_path):
    lines = feed_rows((1, 900, "t,Fog,10"), (1, 0, "t,Fog,20"), (1, 905, "t,Fog,60"))
    harness = FeedHarness(spark, tmp_path, Monitor().start)
    harness.deliver(lines[:1])
    assert latest_average(harness.deliver(lines[1:])) == (3, 30)


@pytest.mark.parametrize(
    ("start", "output"),
    [
        (landing.start_landing, landing.READINGS),
        (landing.start_deduplication, landing.DISTINCT_READINGS),
        (start_status, STATUS),
        (Monitor().start, BULLETINS),
        (sensor_time.start_sensor_hours, sensor_time.HOURS),
        (Cooldown().start, NOTIFICATIONS),
        (SuddenDrops().start, DROPS),
        (Silences().start, SILENCES),
    ],
)
def test_retry_of_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch, start, output
):
    volume_by_sec = {0: 7000, 700: 7000, 900: 8000, 901: 10}
    lines = feed_rows(
        *[(1, sec, f"{NOON},Fog,{volume}") for sec, volume in volume_by_sec.items()]
    )
    harness = FeedHarness(spark, tmp_path, start)
    harness.deliver(lines[:1])
    original_write = AppendTable.write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("lost contact before the batch was committed")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(AppendTable, "write", write_and_fail)
        harness.deliver(lines[1:])

    recovered = harness.deliver([])
    fresh = harness.deliver([], checkpoint="other")
    assert rows(recovered.read(output)) == rows(fresh.read(output)) != []


def test_mistimed_readings_are_quarantined_without_affecting_other_stations(
    spark, tmp_path
):
    lines = feed_rows(
        (1, 0, "2071-01-01 12:00:00,Fog,1"),
        (2, 600, "2026-01-01 12:00:00,Fog,20"),
        (2, 601, "2026-01-01 12:00:00,Fog,300"),
    )
    data_dir = write_tables(tmp_path, feed_lines=lines)
    app = Replay().run_feed(
        spark, data_dir, sensor_time.start_sensor_hours, close_windows=True
    )
    quarantined = app.read(sensor_time.MISTIMED_READINGS)
    assert rows(quarantined.select("line_id", "timing")) == [(1, "early"), (3, "late")]
    assert rows(app.read(sensor_time.HOURS)) == [
        (1, NOON.replace(year=2071), 0, 0, 1, None),
        (2, NOON, 1, 1, 0, 20),
    ]


def test_silence_is_reported_while_open_and_closed_when_station_resumes(
    spark, tmp_path
):
    lines = feed_rows(
        (1, 0, None), (None, 600, "x"), (None, 600.000001, "x"), (1, 900, "")
    )
    harness = FeedHarness(spark, tmp_path, Silences().start)
    assert rows(harness.deliver(lines[:2]).read(SILENCES)) == []
    assert rows(harness.deliver(lines[2:3]).read(SILENCES)) == [(1, NOON, None)]
    assert rows(harness.deliver(lines[3:]).read(SILENCES)) == [(1, NOON, after(900))]


def test_late_line_does_not_trigger_false_silence(spark, tmp_path):
    lines = feed_rows(*[(1, second, "x") for second in [*range(0, 3601, 300), 1]])
    harness = FeedHarness(spark, tmp_path, Silences().start)
    harness.deliver(lines[:-1])
    assert rows(harness.deliver(lines[-1:]).read(SILENCES)) == []


@pytest.mark.parametrize(
    ("job", "volumes_at", "expected"),
    [
        (
            "stream_congestion_sessions",
            {0: 7000, 100: 10, 300: 8001, 600.000001: 6500},
            [
                (1, NOON, after(300), 2, 8001, 7500),
                (1, *[after(600.000001)] * 2, 1, 6500, 6500),
            ],
        ),
        (
            "stream_alert_cooldown",
            {0: 7000, 500: 7001, 899.999999: 7002, 900: 7003, 1799: 7004},
            [(1, 1, NOON, 7000, 0), (4, 1, after(900), 7003, 2)],
        ),
        (
            "stream_sudden_drops",
            {0: 1000, 1: 65535, 2: 1000, 3: 496, 4: 0, 5: 6034, 6: 1001},
            [(4, 1, after(3), 496, 1000.0)],
        ),
    ],
)
def test_station_rules_at_boundary_values(spark, tmp_path, job, volumes_at, expected):
    lines = feed_rows(
        *[(1, seconds, f"t,Fog,{volume}") for seconds, volume in volumes_at.items()]
    )
    assert (
        rows(jobs()[job](spark, write_tables(tmp_path, feed_lines=lines))) == expected
    )


@pytest.mark.parametrize("batches", [2, 7])
def test_order_dependent_rules_match_sequential_reference_on_skewed_feed(
    spark, tmp_path, batches
):
    rng = random.Random(6)
    records = [
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(4000), rng.randrange(9000))
        for _ in range(40_000)
    ]
    lines = feed_rows(
        *[(station, sec, f"t,Fog,{volume}") for station, sec, volume in records]
    )
    ewma_state = {}
    cooldown_state = {}
    drops = []
    notifications = []
    for line_id, (station, sec, volume) in sorted(
        enumerate(records, 1), key=lambda x: x[1][1]
    ):
        reading = (line_id, station, after(sec), volume)
        ewma = ewma_state.get(station, volume)
        if ewma >= 1000 and volume < ewma / 2:
            drops.append((*reading, pytest.approx(ewma, rel=1e-12)))
        ewma_state[station] = 0.75 * ewma + 0.25 * volume

        cooldown_end, suppressed = cooldown_state.get(station, (0, 0))
        if volume > 6000 and sec >= cooldown_end:
            notifications.append((*reading, suppressed))
            cooldown_state[station] = (sec + 900, 0)
        elif volume > 6000:
            cooldown_state[station] = (cooldown_end, suppressed + 1)

    def start(app, feed):
        SuddenDrops().start(app, feed)
        Cooldown().start(app, feed)

    data_dir = write_tables(tmp_path, feed_lines=lines)
    app = Replay(min_batches=batches).run_feed(spark, data_dir, start)
    assert rows(app.read(DROPS)) == sorted(drops)
    assert rows(app.read(NOTIFICATIONS)) == sorted(notifications)


def test_deduplicates_across_batches_and_restarts(spark, awkward_dir):
    replay = Replay(min_batches=4, restart_after=[1, 3])
    deduped = rows(landing.stream_replay_dedup(spark, awkward_dir, replay))
    all_rows = rows(
        landing.feed_landing(spark, awkward_dir).select(
            "station_id", "date_time", "weather", "volume", "line_id"
        )
    )
    assert set(deduped) < set(all_rows)
    assert (
        len(deduped)
        == len({row[:4] for row in deduped})
        == len({row[:4] for row in all_rows})
    )
