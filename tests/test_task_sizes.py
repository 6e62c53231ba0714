"""Tests that per-task data and result sizes stay bounded as input grows. All data is synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kerbcount.catalog import jobs
from kerbcount.plans.quality.counters import find_stuck_runs
from kerbcount.streaming.app import StreamApp
from kerbcount.streaming.live import run_on_pending_files
from kerbcount.streaming.monitor.application import Monitor
from kerbcount.streaming.replay import Replay
from tests import support


@pytest.mark.parametrize(
    "name",
    [
        "incident_detection",
        "weather_window_totals",
        "dominant_weather",
        "stream_feed_health",
        "stream_congestion_spread",
        "stream_busiest_stations",
    ],
)
def test_state_partitions_scale_with_cores_not_input_size(
    spark, monkeypatch, tmp_path, name
):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 1)
    monkeypatch.setattr("kerbcount.streaming.replay._MIN_LINES_PER_TASK", 1)
    lines = support.feed_rows(
        *[(second % 3, second, "t,Rain,7000") for second in range(30)]
    )
    data_dir = support.write_tables(tmp_path / "tables", feed_lines=lines)
    jobs()[name](spark, data_dir, Replay(str(tmp_path / "app"), min_batches=1))
    partitions = {folder.name for folder in tmp_path.glob("app/state/*/state/0/[0-9]*")}
    assert partitions == {"0", "1", "2", "3"}


@pytest.fixture
def written_plans(spark, monkeypatch, tmp_path, name):
    """Capture each write's physical plan over one data batch and two window-closing batches."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    lines = support.feed_rows(
        *[(minute % 2, 60 * minute, "t,Rain,7000") for minute in range(6)]
    )
    stations = [{"station_id": 0, "next_station_id": 1}, {"station_id": 1}]
    data_dir = support.write_tables(
        tmp_path / "tables", feed_lines=lines, stations=stations
    )
    assert jobs()[name](
        spark, data_dir, Replay(str(tmp_path / "app"), min_batches=1)
    ).count()
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "weather_window_totals",
        "dominant_weather",
        "stream_feed_health",
        "stream_congestion_spread",
        "stream_busiest_stations",
    ],
)
def test_stateful_output_written_once_per_batch_without_shuffle_or_cache(
    written_plans, tmp_path
):
    stateful_plans = [plan for plan in written_plans if "ExistingRDD" in plan]
    assert len(stateful_plans) == 3
    assert not [
        plan for plan in stateful_plans if "Exchange" in plan or "InMemory" in plan
    ]
    assert not list(tmp_path.glob("app/batch-*"))


@pytest.mark.parametrize(
    "name", ["stream_congestion_spread", "stream_busiest_stations"]
)
def test_joins_do_not_broadcast_per_station_data(written_plans):
    join_plans = [plan for plan in written_plans if "Join" in plan]
    assert join_plans and not [plan for plan in join_plans if "Broadcast" in plan]


def test_distinct_sender_count_is_exact_with_shared_state_rows(spark, tmp_path):
    senders = [*range(-64, 128), -(2**63), 2**63 - 1, 2**32]
    events = [(sender, 0, "t,Rain,1") for sender in [*senders, *senders, None]]
    lines = support.feed_rows(*events, (None, 60, "t,Rain,1"))
    data_dir = support.write_tables(tmp_path / "tables", feed_lines=lines)
    replay = Replay(str(tmp_path / "app"), min_batches=1)
    health_df = jobs()["stream_feed_health"](spark, data_dir, replay)
    assert support.rows(health_df.select("total_lines", "senders")) == [
        (1, 0),
        (391, 195),
    ]
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "app/state/health"), batchId=0
    )
    assert state_df.count() == 8


def test_alert_burst_is_sorted_across_tasks_in_input_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    volumes = [str(volume) for volume in range(8999, 6999, -1)]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "lines").write_text(
        "".join(f"t,Rain,{volume}\n" for volume in volumes)
    )
    app = StreamApp(session, str(tmp_path / "app"), trigger_seconds=0)
    run_on_pending_files(app, str(tmp_path / "feed"), Monitor().start)

    messages_dir = tmp_path / "app" / "messages"
    sizes = [path.stat().st_size for path in messages_dir.rglob("part-*")]
    assert max(sizes) < sum(sizes) / 3
    actual = [
        token
        for token in support.read_folder_text(messages_dir).split()
        if token in volumes
    ]
    assert actual == [*volumes, "7999"]


@pytest.fixture
def crowded(spark, monkeypatch):
    """Return a session with one shuffle partition, too few for the data at 400 rows per task."""
    monkeypatch.setattr("kerbcount.session._ROWS_PER_TASK", 400, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1b")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    """Write four days of readings spanning a year boundary and return the data directory.

    Each station starts with a stuck counter run and later has a one-hour gap.
    """
    start = datetime(2023, 12, 30)
    readings = [
        {
            "station_id": station,
            "date_time": start + timedelta(hours=hour),
            "weather_main": "Clear",
            "traffic_volume": 300 * (max(hour, 4) % 24) + station,
        }
        for station in range(32)
        for hour in range(96)
        if hour != 30
    ]
    metadata = {
        "line_id": 1,
        "file_id": 1,
        "station_id": 1,
        "uploaded_ts": support.NOON,
    }
    history_lines = [metadata | {"value": support.history_line("Clear", start, 5)}]
    folder = tmp_path_factory.mktemp("network")
    return support.write_tables(folder, readings=readings, history_lines=history_lines)


def max_partition_share(df, partition_col):
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "name",
    [
        "coming_day_forecast",
        "day_ahead_forecast",
        "stuck_counter_runs",
        "next_hour_congestion_model",
        "archive_upsert",
        "day_shape_clusters",
        "outage_estimates",
        "weather_measure_repair",
    ],
)
def test_task_count_scales_with_input_size(crowded, network_dir, name):
    original_conf = crowded.conf.getAll
    files = jobs()[name](crowded, network_dir).inputFiles()
    assert max_partition_share(crowded.read.parquet(*files), F.input_file_name()) < 0.4
    assert crowded.conf.getAll == original_conf


@pytest.mark.parametrize("min_hours", [1, 2, 4, 5, 6])
def test_stuck_run_includes_hours_before_threshold_is_reached(spark, min_hours):
    volumes = {
        0: 7,
        1: 7,
        2: 7,
        3: 7,
        4: 7,
        6: 7,
        7: 7,
        8: 9,
        9: 7,
        10: 7,
        11: 7,
        12: 7,
    }
    readings = [(1, hour, volume) for hour, volume in volumes.items()]
    hourly_df = spark.createDataFrame(
        readings, "station_id long, hour long, volume long"
    )
    actual = support.rows(find_stuck_runs(hourly_df, min_hours))
    runs = [(0, 5, 5, 7), (6, 8, 2, 7), (8, 9, 1, 9), (9, 13, 4, 7)]
    expected = [run for run in runs if run[2] >= min_hours]
    assert [
        (start.hour, end.hour, *rest) for _, start, end, *rest in actual
    ] == expected


def test_large_archive_is_read_into_multiple_partitions(
    crowded, monkeypatch, network_dir
):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 1)
    monkeypatch.setattr(
        "kerbcount.sources.versioned._STORED_BYTES_PER_TASK", 2000, raising=False
    )
    merged_df = jobs()["archive_upsert"](crowded, network_dir)
    assert max_partition_share(merged_df, F.spark_partition_id()) < 0.4
    assert support.rows(merged_df.groupBy("outcome").count()) == [
        ("kept", 3039),
        ("updated", 1),
    ]
