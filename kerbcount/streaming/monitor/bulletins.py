"""Emit one bulletin per batch interval, with its alerts, the running average and weather totals.

A watermarked window is only emitted after it ends, but a bulletin must be emitted in the same
micro-batch as its readings. Each micro-batch is therefore pre-aggregated into *panes*, one per
interval and weather, which are merged with the stored panes of the last 30 seconds. The average and
the window totals are both derived from these partial sums. A late line updates the bulletins from
its own interval onward.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import (
    CONGESTION_THRESHOLD,
    is_congested,
    mean_of_totals,
)
from kerbcount.functions.messages import (
    WINDOW_HEADING_FORMAT,
    WINDOW_ROW_FORMAT,
    alert_message,
    average_message,
)
from kerbcount.operators.feed import BATCH_SECONDS, WIRE_FIELDS
from kerbcount.operators.running_totals import with_running_totals
from kerbcount.streaming.app import Output, StreamApp, persisted
from kerbcount.streaming.monitor.alerts import ALERTS
from kerbcount.streaming.monitor.weather import WINDOW_SECONDS

BULLETINS = Output("bulletins", key=("batch_end",))
PANES = Output("panes", key=())

# A mark is the end of a batch interval, counted in intervals since the Unix epoch. This sentinel
# precedes any arrival.
_MIN_MARK = -(2**62)
_ALERT_COLUMNS = ("line_id", "station_id", "arrival_ts", *WIRE_FIELDS)


class _PaneState(NamedTuple):
    """The stored panes after a micro-batch, and the latest mark that has a bulletin."""

    panes: DataFrame
    issued: int


@dataclass(frozen=True)
class Bulletins:
    """Configures and runs the bulletin query.

    Attributes:
        lateness: how long bulletins can be updated, in microseconds. A later reading still alerts
            and counts in the average from then on, but is excluded from all windows.
        flags: additional boolean input columns to count in each bulletin.
    """

    threshold: int = CONGESTION_THRESHOLD
    batch_seconds: int = BATCH_SECONDS
    window_seconds: int = WINDOW_SECONDS
    lateness: int = 0
    flags: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.window_seconds < 1 or self.window_seconds % self.batch_seconds:
            raise ValueError("A window must be a whole number of batches")

    def start(self, app: StreamApp, lines: DataFrame) -> None:
        """Store alerts and bulletins and emit their messages. `lines` must have the wire fields."""
        # A line belongs to the next mark. A tick only signals that the previous mark has passed.
        previous_mark = clock.floor_div(clock.to_micros("arrival_ts"), self._spacing)
        is_alert = is_congested(threshold=self.threshold)
        projected = lines.select(
            (previous_mark + (~F.col("is_tick")).cast("int")).alias("mark"),
            F.when(F.col("volume").isNotNull(), F.col("weather")).alias("weather"),
            F.when(is_alert, F.struct(*_ALERT_COLUMNS)).alias("alert"),
            "volume",
            "is_tick",
            *self.flags,
        )

        state = None

        def process_batch(batch: DataFrame, version: int) -> None:
            nonlocal state
            if state is None and version > 0:
                panes = app.table(PANES).read(before=version)
                state = _PaneState(panes, panes.agg(_latest_mark()).first()[0])
            with persisted(batch):
                state = self._issue(app, batch, version, state)

        app.each_batch(BULLETINS.name, projected, process_batch)

    @property
    def _spacing(self) -> int:
        return self.batch_seconds * clock.SECOND

    @property
    def _span(self) -> int:
        return self.window_seconds // self.batch_seconds

    @property
    def _counts(self) -> list[str]:
        return ["batch_records", "batch_volume", "alerts", *self.flags]

    def _issue(
        self, app: StreamApp, batch: DataFrame, version: int, state: _PaneState | None
    ) -> _PaneState:
        panes = self._sum_into_panes(batch)
        issued_mark = _MIN_MARK
        observation = Observation()
        if state:
            panes = self._merge(panes, *state)
            issued_mark = state.issued
        min_changed = F.least(
            F.min(F.when(F.col("is_new"), F.col("mark"))), F.lit(issued_mark + 1)
        )
        metrics = [
            min_changed.alias("changed"),
            _latest_mark(),
            F.count("*").alias("panes"),
        ]
        app.table(PANES).write(panes.observe(observation, *metrics), version)

        panes = app.read(PANES)
        max_mark = observation.get["newest"]
        min_mark = max(observation.get["changed"], self._oldest_open(issued_mark))
        if version == 0 or min_mark <= max_mark:
            alerts = batch.filter(F.col("alert").isNotNull()).select("alert.*")
            app.store(ALERTS, alerts, version)
            bulletins = self._bulletins(
                panes, observation.get["panes"], min_mark, max_mark
            )
            app.store(
                BULLETINS, bulletins, version, lambda df: self._messages(alerts, df)
            )
        return _PaneState(panes, max_mark)

    def _oldest_open(self, issued_mark: int) -> int:
        return issued_mark - math.ceil(self.lateness / self._spacing)

    def _sum_into_panes(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("mark", "weather").agg(
            F.count("volume").alias("batch_records"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("batch_volume"),
            F.count("alert").alias("alerts"),
            *[F.count_if(flag).alias(flag) for flag in self.flags],
            F.bool_or(~F.col("is_tick")).alias("is_new"),
        )

    def _merge(
        self, new_panes: DataFrame, stored_panes: DataFrame, issued_mark: int
    ) -> DataFrame:
        """Merge panes, compacting those that no open window needs into one with a null weather."""
        oldest_open = self._oldest_open(issued_mark)
        expired_mark = oldest_open - self._span
        mark = F.col("mark")
        is_needed = F.when(F.col("is_new"), mark >= oldest_open).otherwise(
            mark > expired_mark
        )
        return (
            new_panes.unionByName(stored_panes.withColumn("is_new", F.lit(False)))
            .groupBy(
                F.when(is_needed, mark).otherwise(expired_mark).alias("mark"),
                F.when(is_needed, F.col("weather")).alias("weather"),
            )
            .agg(*_sums(self._counts), F.bool_or("is_new").alias("is_new"))
        )

    def _bulletins(
        self, panes: DataFrame, num_panes: int, min_mark: int, max_mark: int
    ) -> DataFrame:
        """Build bulletins for marks in [min_mark, max_mark] with a pane or a non-empty window."""
        mark = F.col("mark")
        has_readings = F.col("weather").isNotNull()
        last_end = F.when(
            has_readings, F.least(mark + self._span - 1, F.lit(max_mark))
        ).otherwise(mark)
        # Collapse all earlier marks into one row, which seeds the running totals.
        batch_end = clock.from_micros(
            F.greatest("end", F.lit(min_mark - 1)) * self._spacing
        )
        mark_sums = [
            F.expr(f"sum(if(end = mark, {name}, 0)) AS {name}") for name in self._counts
        ]
        totals = F.collect_list(F.when(has_readings, F.struct("weather", "total")))
        bulletins = (
            panes.withColumn("end", F.explode(F.sequence(mark, last_end)))
            .withColumn("batch_end", batch_end)
            .repartition("batch_end")
            .groupBy("batch_end", "weather")
            .agg(*mark_sums, F.sum("batch_volume").alias("total"))
            .groupBy("batch_end")
            .agg(*_sums(self._counts), F.sort_array(totals).alias("totals"))
        )
        running_columns = {"records": "batch_records", "total_volume": "batch_volume"}
        max_rows = min(max_mark - min_mark + 2, num_panes * self._span)
        bulletins = with_running_totals(
            bulletins, "batch_end", running_columns, max_rows
        )
        is_in_range = (
            clock.floor_div(clock.to_micros("batch_end"), self._spacing) >= min_mark
        )
        return bulletins.filter(is_in_range).select(
            "batch_end",
            *self._counts,
            *running_columns,
            mean_of_totals("total_volume", "records").alias("avg_volume"),
            F.col("totals.weather").alias("weathers"),
            F.col("totals.total").alias("weather_volumes"),
        )

    def _messages(self, alerts: DataFrame, bulletins: DataFrame) -> DataFrame:
        """Format each interval's alerts, then its running average and weather totals, if any."""
        weather_lines = F.zip_with(
            "weathers",
            "weather_volumes",
            lambda w, v: F.format_string(WINDOW_ROW_FORMAT, w, v),
        )
        heading = F.when(
            F.size("weathers") > 0, WINDOW_HEADING_FORMAT % self.window_seconds
        )
        summaries = bulletins.filter(F.col("records") > 0).select(
            F.col("batch_end").alias("time"),
            F.lit(-1).alias("place"),
            F.concat_ws("\n", average_message(), heading, weather_lines).alias(
                "summary"
            ),
        )
        # A whole batch can share one arrival time, so a tiebreaker lets the sort spread its alerts
        # across tasks. The much larger boxed messages are only formatted after the sort.
        tiebreaker = F.monotonically_increasing_id().alias("place")
        alert_rows = alerts.select(
            F.col("arrival_ts").alias("time"), tiebreaker, *WIRE_FIELDS
        )
        entries = summaries.unionByName(alert_rows, allowMissingColumns=True)
        message = F.coalesce("summary", F.concat(F.lit("\n"), alert_message()))
        return entries.orderBy("time", "place").select(message.alias("message"))


def _latest_mark() -> Column:
    return F.coalesce(F.max("mark"), F.lit(_MIN_MARK)).alias("newest")


def _sums(columns: list[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
