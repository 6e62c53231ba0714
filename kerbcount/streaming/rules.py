"""Stateful streaming rules that keep per-station state across micro-batches.

Spark's per-key state functions would send all of a station's rows to one task, and the data is
skewed: one station can send a third of the feed. A rule instead receives each micro-batch as a
DataFrame, so it can pre-aggregate or partition a station by time. Its state is a table with one row
per station, versioned by batch, so a retried batch starts from the same state as the first attempt.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbcount.streaming.app import Output, StreamApp, persisted


class StationRule(ABC):
    """A stateful rule that writes to `output`. `memory` is its state schema minus `station_id`."""

    output: ClassVar[Output]
    memory: ClassVar[str]

    @abstractmethod
    def advance(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """Return the intermediate result that `findings` and `remember` share. It is cached."""

    @abstractmethod
    def findings(self, processed: DataFrame) -> DataFrame:
        """Return the rows to write to the output."""

    @abstractmethod
    def remember(self, processed: DataFrame) -> DataFrame:
        """Return the state rows to upsert, for the stations whose state changed."""

    def start_on(self, app: StreamApp, stream: DataFrame) -> None:
        """Start a query that applies the rule to each micro-batch of `stream`."""
        state_output = Output(f"{self.output.name}_memory", key=("station_id",))
        empty_state = F.array().cast(f"array<struct<station_id bigint, {self.memory}>>")

        def process_batch(batch: DataFrame, version: int) -> None:
            if version == 0:
                state = batch.limit(0).select(F.inline(empty_state))
            else:
                state = app.table(state_output).read(before=version)
            with persisted(batch), persisted(self.advance(batch, state)) as processed:
                app.store(self.output, self.findings(processed), version)
                app.store(state_output, self.remember(processed), version)

        app.each_batch(self.output.name, stream, process_batch)
