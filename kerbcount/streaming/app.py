"""Manage streaming queries whose checkpoints and outputs share one root folder.

    state/<name>      Spark checkpoint for each query
    tables/<name>     output rows, one version per non-empty micro-batch
    messages/<name>   human-readable messages, versioned the same way
    batch-<id>        temporary copy of a detached micro-batch, deleted after processing

Restarting with the same folder resumes from the checkpoints; a new folder starts from scratch.
Storing outputs alongside their checkpoints keeps the two consistent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbcount.operators.feed import BATCH_SECONDS
from kerbcount.sources.storage import scratch_folder
from kerbcount.sources.versioned import AppendTable, KeyedTable

Transform = Callable[[DataFrame], DataFrame]
StartQueries = Callable[["StreamApp", DataFrame], None]


@dataclass(frozen=True)
class Output:
    """A streaming output table. Rows are upserted by `key` if set, and appended otherwise."""

    name: str
    key: tuple[str, ...] | None = None


class StreamApp:
    """Manages streaming queries and their outputs. Stops all queries on context manager exit."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trigger_seconds: int = BATCH_SECONDS,
        echo: Callable[[str], None] | None = None,
    ):
        """`echo` is an optional callback for each message, e.g. `print` for console output."""
        self.spark = spark
        self.folder = folder
        self.trigger_seconds = trigger_seconds
        self.echo = echo
        self.queries: dict[str, StreamingQuery] = {}

    def __enter__(self) -> "StreamApp":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def write(
        self,
        output: Output,
        stream_df: DataFrame,
        finish: Transform | None = None,
        messages: Transform | None = None,
        detach: bool = False,
    ) -> None:
        """Start a query that writes `stream_df` with exactly-once semantics.

        `finish` transforms each micro-batch before the write, for batch-only operations such as
        ranking. `messages` maps the written rows to a single text column to emit. See `each_batch`
        for `detach`.
        """

        def write_batch(batch: DataFrame, version: int) -> None:
            self.store(output, finish(batch) if finish else batch, version, messages)

        mode = "append" if output.key is None else "update"
        self.each_batch(output.name, stream_df, write_batch, mode, detach)

    def store(
        self,
        output: Output,
        df: DataFrame,
        version: int,
        messages: Transform | None = None,
    ) -> None:
        """Write one micro-batch to an output table and emit its messages.

        Empty batches are skipped with an interval trigger, which also fires while the feed is idle.
        The first batch is always written to record the schema.
        """
        skip_if_empty = version > 0 and self.trigger_seconds > 0
        if not messages and not skip_if_empty:
            self.table(output).write(df, version)
            return
        # This coalesce merges no partitions. It clears a stale sort order that can break caching.
        with persisted(df.coalesce(2**31 - 1)) as df:
            if skip_if_empty and not df.count():
                return
            self.table(output).write(df, version)
            if messages:
                self._emit(messages(df), output, version)

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
        detach: bool = False,
    ) -> None:
        """Start a query that passes each micro-batch to `handler`, which must be idempotent.

        With `detach`, `handler` receives a materialized copy of the batch. Use it when further
        transforming a stateful query's output: tasks derived from the original batch report a
        metric for every state partition, even downstream of a cache or shuffle.
        """

        def handle_detached(batch: DataFrame, version: int) -> None:
            with scratch_folder(self.spark, "batch", self.folder) as folder:
                batch.write.parquet(f"{folder}/rows")
                handler(
                    self.spark.read.schema(batch.schema).parquet(f"{folder}/rows"),
                    version,
                )

        self.queries[name] = (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self.folder}/state/{name}")
            .trigger(processingTime=f"{self.trigger_seconds} seconds")
            .foreachBatch(handle_detached if detach else handler)
            .start()
        )

    def table(self, output: Output) -> AppendTable | KeyedTable:
        """Return the table backing `output`."""
        path = f"{self.folder}/tables/{output.name}"
        if output.key is None:
            return AppendTable(self.spark, path)
        return KeyedTable(self.spark, path, output.key)

    def read(self, output: Output) -> DataFrame:
        """Read the rows written to `output` so far. The queries do not need to be running."""
        return self.table(output).read()

    def catch_up(self) -> None:
        """Block until every query has processed all available input."""
        for query in self.queries.values():
            query.processAllAvailable()

    def is_running(self) -> bool:
        """Return whether all queries are active. If a query has failed, raise its exception."""
        for query in self.queries.values():
            if error := query.exception():
                raise error
        return all(query.isActive for query in self.queries.values())

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries.values():
            query.stop()

    def _emit(self, messages: DataFrame, output: Output, version: int) -> None:
        path = f"{self.folder}/messages/{output.name}/version={version}"
        messages.write.mode("overwrite").text(path)
        if self.echo:
            for (message,) in messages.toLocalIterator():
                self.echo(message)


class FeedRunner(Protocol):
    """Supplies the sensor feed to a streaming job: `Replay` for stored data, `Follow` for live."""

    def run_feed(
        self,
        spark: SparkSession,
        data_dir: str,
        start: StartQueries,
        close_windows: bool = False,
    ) -> StreamApp:
        """Run the queries created by `start` until the feed ends, and return the stopped app."""


@contextmanager
def persisted(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the block and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
