"""Test live feeds in wall-clock time. Connections are in-process, so no port is opened."""

import errno
import socket
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbcount.sources.sockets import MAX_LINE_BYTES, Gateway, Receiver
from kerbcount.streaming import live
from kerbcount.streaming.app import StreamApp
from kerbcount.streaming.lines import union_sources
from kerbcount.streaming.monitor.alerts import ALERTS, congestion_alerts, start_alerts
from kerbcount.streaming.monitor.application import Monitor, latest_average
from kerbcount.streaming.monitor.average import running_average
from kerbcount.streaming.monitor.validated import QUARANTINE, start_validated_monitor
from tests.support import rows, write_tables


def make_fake_connect(*connections):
    """Build a fake `connect` that raises the next error or returns the next scripted connection."""
    attempts = list(connections)

    # Defined locally so that it is serialized to Spark workers with the function that uses it.
    class FakeConnection:
        def __init__(self, script):
            self.script = list(script)

        def __enter__(self):
            return self

        def __exit__(self, *_):
            pass

        def setsockopt(self, *_):
            pass

        def recv(self, _size):
            event = self.script.pop(0) if self.script else b""
            if isinstance(event, OSError):
                raise event
            return event

    def connect(_address, _timeout):
        attempt = attempts.pop(0) if attempts else ConnectionRefusedError()
        if isinstance(attempt, OSError):
            raise attempt
        return FakeConnection(attempt)

    return connect


@contextmanager
def running(run, app, *arguments):
    """Run an app in a background thread and yield a function that polls until a condition holds."""

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(run, app, *arguments)
        try:
            yield wait_until
        finally:
            app.stop()
            future.result()


def test_receiver_reconnects_without_emitting_partial_lines():
    connect = make_fake_connect(
        ConnectionRefusedError(),
        [
            b"a,Gr\xc3",
            TimeoutError(),
            b"\xa9sil,1\r",
            b"\nb,Fog,85",
            ConnectionResetError(),
        ],
        [b"b,Fog,8500\n\nc,Fog,7", TimeoutError(errno.ETIMEDOUT, "the peer is gone")],
        ConnectionRefusedError(),
        [b"d,Fog,2"],
    )
    receiver = Receiver(retry_seconds=0, max_refusals=2, connect=connect)
    assert sum(receiver.listen(Gateway()), []) == [
        "a,Grésil,1",
        "b,Fog,8500",
        "",
        "d,Fog,2",
    ]


def test_receiver_disconnects_when_line_exceeds_max_bytes():
    connect = make_fake_connect([b"x" * MAX_LINE_BYTES, b"x", b"\n"], [b"t,Fog,1\n"])
    receiver = Receiver(retry_seconds=0, max_refusals=1, connect=connect)
    assert sum(receiver.listen(Gateway()), []) == ["t,Fog,1"]


def test_idle_socket_is_not_treated_as_disconnected():
    client_socket, server_socket = socket.socketpair()
    client_socket.settimeout(0.01)
    batches = Receiver(connect=lambda *_: client_socket).listen(Gateway())
    with server_socket:
        assert next(batches) == []
        server_socket.sendall(b"t,Fog,1\n")
        assert next(batches) == ["t,Fog,1"]
    batches.close()


def test_writes_lines_from_each_gateway_with_unique_ids_and_arrival_timestamps(
    spark, tmp_path
):
    receiver = Receiver(
        retry_seconds=0, max_refusals=1, connect=make_fake_connect([b"x\n"], [b"y\n"])
    )
    landing_dir = str(tmp_path / "with space")
    assert receiver.run(spark, [Gateway(station_id=7), Gateway()], landing_dir) == 4
    landed_df = spark.read.parquet(landing_dir)
    expected = [(station_id, line) for station_id in (None, 7) for line in "xy"]
    assert rows(landed_df.select("station_id", "value")) == expected
    assert landed_df.select("line_id").distinct().count() == 4
    assert dict(landed_df.dtypes)["arrival_ts"] == "timestamp_ntz"


def test_alerts_continue_after_connection_reset(spark, tmp_path):
    connect = make_fake_connect(
        [b"t,Rain,8500\n", ConnectionResetError()], [b"t,Fog,7200\nt,Fog,1\n"]
    )
    receiver = Receiver(flush_seconds=0.1, retry_seconds=0.2, connect=connect)
    messages = []
    app = StreamApp(spark, str(tmp_path), trigger_seconds=1, echo=messages.append)
    with running(
        live.run_on_sockets, app, [Gateway()], start_alerts, receiver
    ) as wait_until:
        wait_until(lambda: len(messages) == 2)
    assert rows(app.read(ALERTS).select("weather", "volume")) == [
        ("Fog", 7200),
        ("Rain", 8500),
    ]


def test_emits_averages_and_windows_while_feed_is_idle(spark, tmp_path):
    feed = live.live_feed(live.text_lines(spark, str(tmp_path / "feed")))
    (tmp_path / "feed" / "lines.txt").write_text("t,Rain,8500\n\nnot a reading\n")
    messages = []

    def count_logs(text):
        return sum(text in message for message in messages)

    app = StreamApp(
        spark, str(tmp_path / "app"), trigger_seconds=1, echo=messages.append
    )
    monitor = Monitor(batch_seconds=1, window_seconds=3)
    with running(live.run_live, app, feed, monitor.start) as wait_until:
        wait_until(lambda: count_logs("(last 3 s)") == 3 and count_logs("[STATS]") >= 6)
    assert count_logs("CONGESTION ALERT") == 1
    assert count_logs("Rain                 -> 8500 vehicles") == 3
    assert count_logs("8500 vehicles/hour  (total processed: 1 records)") == count_logs(
        "[STATS]"
    )
    assert app.table(ALERTS).versions() == [0]


def test_validates_union_of_two_live_sources(spark, tmp_path):
    sources = {
        name: live.text_lines(spark, str(tmp_path / name))
        for name in ("sensor", "manual")
    }
    (tmp_path / "sensor" / "lines.txt").write_text("t,Rain,7000\n#t,Rain,9000\n")
    (tmp_path / "manual" / "lines.txt").write_text("t,Fog,lots\nt,Fog,1000\n")
    messages = []
    app = StreamApp(
        spark, str(tmp_path / "app"), trigger_seconds=1, echo=messages.append
    )
    feed = live.live_feed(union_sources(**sources))
    with running(live.run_live, app, feed, start_validated_monitor) as wait_until:
        wait_until(lambda: "ALERT" in str(messages) and "STATS" in str(messages))
        wait_until(app.table(QUARANTINE).versions)
    assert latest_average(app) == (2, 4000)
    assert rows(app.read(ALERTS).select("volume")) == [(7000,)]
    assert rows(app.read(QUARANTINE).select("source", "reason")) == [
        ("manual", 'traffic_volume must be an integer, got: "lots"')
    ]


def test_streaming_job_can_read_landing_folder_instead_of_replay(
    spark, empty_dir, tmp_path
):
    landing, messages = str(tmp_path / "landed"), []
    app = StreamApp(
        spark, str(tmp_path / "app"), trigger_seconds=1, echo=messages.append
    )

    def send(data):
        receiver = Receiver(
            retry_seconds=0, max_refusals=1, connect=make_fake_connect([data])
        )
        receiver.run(spark, [Gateway()], landing)

    def run_job(app):
        assert (
            running_average(spark, empty_dir, live.Follow(landing, app))
            .first()
            .avg_volume
            == 20
        )

    with running(run_job, app) as wait_until:
        send(b"t,Fog,10\n")
        wait_until(lambda: "1 records" in str(messages))
        send(b"t,Fog,30\n")
        wait_until(lambda: "2 records" in str(messages))


def test_pending_text_files_are_processed_exactly_once(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    files = [("a", "t,Rain,8500\njunk\n", (1, 8500)), ("b", "t,Fog,4200", (2, 6350))]
    for name, text, expected in files:
        (tmp_path / "feed" / name).write_text(text)
        app = StreamApp(spark, str(tmp_path / "app"), trigger_seconds=0)
        live.run_on_pending_files(app, str(tmp_path / "feed"), Monitor().start)
        assert latest_average(app) == expected
    assert rows(app.read(ALERTS).select("weather", "volume")) == [("Rain", 8500)]


def test_late_data_is_written_to_late_lines_table(spark, empty_dir, tmp_path):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    lines = [
        {"line_id": age, "arrival_ts": now - timedelta(seconds=age)} for age in (30, 90)
    ]
    feed_path = Path(
        write_tables(tmp_path / "tables", feed_lines=lines), "feed_lines.parquet"
    )
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "lines.parquet").write_bytes(feed_path.read_bytes())

    def run_job(app):
        congestion_alerts(
            spark, empty_dir, live.Follow(str(tmp_path / "landed"), app, 60)
        )

    app = StreamApp(spark, str(tmp_path / "app"), trigger_seconds=1)
    with running(run_job, app) as wait_until:
        wait_until(
            lambda: app.table(live.LATE_LINES).versions()
            and app.table(ALERTS).versions()
        )
    assert rows(app.read(live.LATE_LINES).select("line_id")) == [(90,)]


def test_query_failure_stops_all_queries(spark, tmp_path):
    def start(app, feed):
        start_alerts(app, feed)
        app.each_batch("broken", feed, lambda batch, version: 1 / 0)

    app = StreamApp(spark, str(tmp_path / "app"), trigger_seconds=1)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        live.run_live(
            app, live.live_feed(live.text_lines(spark, str(tmp_path / "feed"))), start
        )
    assert not any(query.isActive for query in app.queries.values())
