"""Ingest line-delimited feeds over TCP into shared storage.

Spark's built-in socket source runs on one machine, cannot replay data and never reconnects after
a disconnect. Here each gateway is read by a dedicated task that reconnects automatically and is
rescheduled by Spark if its executor is lost. The output files use the `feed_lines` schema, so any
number of queries can stream them and replay them for recovery.

A receiver occupies one core while it runs. Speculative execution must be disabled.
"""

import itertools
import socket
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kerbcount.sources.storage import make_folder, qualify_path

DEFAULT_PORT = 9999

# A peer that exceeds this size without a newline is treated as faulty, triggering a reconnect.
MAX_LINE_BYTES = 1 << 22


@dataclass(frozen=True)
class Gateway:
    """A TCP endpoint serving wire-format lines. `station_id` is set if it serves one station."""

    host: str = "localhost"
    port: int = DEFAULT_PORT
    station_id: int | None = None


@dataclass(frozen=True)
class Receiver:
    """Reads lines from gateways and writes them to Parquet files.

    Attributes:
        flush_seconds: interval between flushes. TCP cannot replay, so buffered lines are lost if
            the executor fails.
        retry_seconds: delay before reconnecting.
        max_refusals: maximum consecutive connection failures per gateway; None retries forever.
        connect: connection factory that takes an address and a timeout.
    """

    flush_seconds: float = 1.0
    retry_seconds: float = 2.0
    max_refusals: int | None = None
    connect: Callable = socket.create_connection

    def run(self, spark: SparkSession, gateways: Sequence[Gateway], folder: str) -> int:
        """Ingest into `folder` until all gateways exhaust their retries; return the line count."""
        make_folder(spark, folder)
        if not gateways:
            return 0
        uri = qualify_path(spark, folder).replace("s3a://", "s3://", 1)

        def receive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in batch["id"].to_pylist():
                    # Seed IDs from the current time so they stay unique across task retries.
                    ids = itertools.count(
                        _now_micros() * len(gateways) + index, len(gateways)
                    )
                    yield pa.record_batch(
                        {"lines": [self._land(gateways[index], ids, uri)]}
                    )

        tasks = spark.range(0, len(gateways), numPartitions=len(gateways))
        return tasks.mapInArrow(receive, "lines bigint").agg(F.sum("lines")).first()[0]

    def _land(self, gateway: Gateway, ids: Iterator[int], uri: str) -> int:
        lines_written = 0
        next_flush = time.monotonic() + self.flush_seconds
        buffer: list[tuple[int, int, str]] = []
        for lines in self.listen(gateway):
            arrival_micros = _now_micros()
            buffer += [(next(ids), arrival_micros, line) for line in lines]
            if time.monotonic() >= next_flush:
                lines_written += _write_file(buffer, gateway, uri)
                buffer = []
                next_flush = time.monotonic() + self.flush_seconds
        return lines_written + _write_file(buffer, gateway, uri)

    def listen(self, gateway: Gateway) -> Iterator[list[str]]:
        """Yield batches of lines from a gateway (empty while idle), reconnecting on disconnect."""
        failed_attempts = 0
        while self.max_refusals is None or failed_attempts < self.max_refusals:
            try:
                connection = self.connect(
                    (gateway.host, gateway.port), self.flush_seconds
                )
            except OSError:
                failed_attempts += 1
            else:
                failed_attempts = 0
                with connection:
                    yield from _read_lines(connection)
            yield []
            time.sleep(self.retry_seconds)


def _read_lines(connection: socket.socket) -> Iterator[list[str]]:
    """Yield batches of lines until disconnected. A connection error discards any partial line."""
    connection.setsockopt(socket.SOL_SOCKET, socket.SO_KEEPALIVE, 1)
    partial_line = b""
    while len(partial_line) <= MAX_LINE_BYTES:
        try:
            data = connection.recv(1 << 16)
        except OSError as error:
            is_idle = isinstance(error, TimeoutError) and error.errno is None
            if not is_idle:
                return
            yield []
            continue
        lines = (partial_line + data).splitlines(keepends=True)
        partial_line = lines.pop() if data and not data.endswith(b"\n") else b""
        yield [line.rstrip(b"\r\n").decode("utf-8", errors="replace") for line in lines]
        if not data:
            return


def _write_file(
    rows: Sequence[tuple[int, int, str]], gateway: Gateway, uri: str
) -> int:
    """Write to a temporary name that Spark ignores, then rename it to prevent partial reads."""
    if rows:
        ids, arrival_times, lines = zip(*rows)
        columns = {
            "line_id": pa.array(ids, pa.int64()),
            "station_id": pa.repeat(
                pa.scalar(gateway.station_id, pa.int64()), len(rows)
            ),
            "arrival_ts": pa.array(arrival_times, pa.timestamp("us")),
            "value": pa.array(lines, pa.string()),
        }
        file_system, folder = FileSystem.from_uri(uri)
        pq.write_table(pa.table(columns), f"{folder}/_{ids[0]}", filesystem=file_system)
        file_system.move(f"{folder}/_{ids[0]}", f"{folder}/{ids[0]}.parquet")
    return len(rows)


def _now_micros() -> int:
    return time.time_ns() // 1000
