"""Throttle alerts to at most one notification per station per cooldown period.

Each notification depends on the previous one. To avoid processing all of a station's alerts in a
single task, they are split into time buckets. Each bucket computes a transition table that maps
every possible incoming cooldown expiry to the outgoing one. Only these summaries are folded per
station, which yields the actual initial state of each bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import CONGESTION_THRESHOLD
from kerbcount.operators.feed import congested
from kerbcount.session import query_settings
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.lines import station_readings
from kerbcount.streaming.replay import Replay
from kerbcount.streaming.rules import StationRule

NOTIFICATIONS = Output("notifications")

_COOLDOWNS_PER_BUCKET = 4

# Alerts are joined and then grouped by station. By default, Spark skips skew join optimization to
# avoid a second shuffle, which leaves a hot station in a single task.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


@dataclass(frozen=True)
class Cooldown(StationRule):
    """Suppress a station's alerts for `wait` microseconds after each notification."""

    wait: int = 15 * clock.MINUTE
    threshold: int = CONGESTION_THRESHOLD

    output = NOTIFICATIONS
    memory = "quiet_until bigint, suppressed bigint"

    def start(self, app: StreamApp, feed: DataFrame) -> None:
        """Write each notification once, with the number of alerts suppressed before it."""
        alerts = congested(station_readings(feed), self.threshold)
        arrival = clock.to_micros("arrival_ts").alias("at")
        with query_settings(app.spark, SKEW_JOIN_CONF):
            self.start_on(
                app, alerts.select("station_id", arrival, "line_id", "volume")
            )

    def advance(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """Return notifications and each bucket's final state, with prior `suppressed` counts."""
        buckets = self.stretches(batch, state)
        initialized = buckets.select("station_id", "stretch", "groups").join(
            self._entries(buckets), ["station_id", "stretch"]
        )
        steps = initialized.select("station_id", "stretch", F.inline(self._walk()))
        station_window = Window.partitionBy("station_id").orderBy("stretch", "position")
        preceding = station_window.rowsBetween(Window.unboundedPreceding, -1)
        run_start = F.max(
            F.when(F.col("first").isNotNull(), F.col("position") + 1)
        ).over(preceding)
        return steps.withColumn(
            "suppressed", F.col("position") - F.coalesce(run_start, F.lit(0))
        )

    def stretches(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """Aggregate alerts into sorted `groups` per station and time bucket (`stretch`).

        Only a group's first alert can trigger a notification. One group covers the station's
        current cooldown and another the following cooldown period. A shorter batch, typical of a
        high-volume feed, is therefore reduced in parallel to two rows per station. Later alerts
        are grouped by timestamp.
        """
        (batch_start,) = batch.agg(F.min("at")).first()
        arrival = F.col("at")
        quiet_until = F.col("quiet_until")
        group_key = (
            F.when(arrival < quiet_until, None)
            .when(arrival < quiet_until + self.wait, quiet_until)
            .otherwise(arrival)
        )
        groups = (
            batch.join(state, "station_id", "left")
            .withColumn("quiet_until", F.greatest(quiet_until, F.lit(batch_start)))
            .fillna({"suppressed": 0})
            .groupBy("station_id", "quiet_until", "suppressed", group_key)
            .agg(
                F.min(F.struct("at", "line_id", "volume")).alias("first"),
                F.count("*").alias("alerts"),
            )
        )
        bucket = clock.floor_div("first.at", _COOLDOWNS_PER_BUCKET * self.wait).alias(
            "stretch"
        )
        return groups.groupBy("station_id", "quiet_until", "suppressed", bucket).agg(
            F.sort_array(F.collect_list(F.struct("first", "alerts"))).alias("groups"),
            F.sum("alerts").alias("alerts"),
        )

    def findings(self, processed: DataFrame) -> DataFrame:
        return processed.filter(F.col("first").isNotNull()).select(
            "first.line_id",
            "station_id",
            clock.from_micros("first.at").alias("arrival_ts"),
            "first.volume",
            F.col("suppressed").alias("suppressed_before"),
        )

    def remember(self, processed: DataFrame) -> DataFrame:
        return (
            processed.filter(F.col("first").isNull())
            .groupBy("station_id")
            .agg(
                F.max("quiet_until").alias("quiet_until"),
                F.max_by("suppressed", "stretch").alias("suppressed"),
            )
        )

    def _entries(self, buckets: DataFrame) -> DataFrame:
        """Return each bucket's initial `quiet_until` and the number of alerts preceding it."""

        def make_state(quiet_until: Column, position: Column) -> Column:
            return F.struct(
                quiet_until.alias("quiet_until"), position.alias("position")
            )

        def append_next_state(states: Column, bucket: Column) -> Column:
            current = F.element_at(states, -1)
            candidates = F.filter(
                bucket["exits"], lambda x: x["up_to"] >= current["quiet_until"]
            )
            quiet_until = F.coalesce(
                F.get(candidates, 0)["quiet_until"], current["quiet_until"]
            )
            return F.array_append(
                states, make_state(quiet_until, current["position"] + bucket["alerts"])
            )

        summaries = buckets.withColumn(
            "exits", _cooldown_transitions(F.col("groups.first.at"), self.wait)
        )
        station_summaries = summaries.groupBy(
            "station_id", "quiet_until", "suppressed"
        ).agg(
            F.sort_array(F.collect_list(F.struct("stretch", "alerts", "exits"))).alias(
                "chain"
            )
        )
        initial_states = F.array(make_state(F.col("quiet_until"), F.col("suppressed")))
        states = F.aggregate("chain", initial_states, append_next_state)
        bucket_states = F.zip_with(
            "chain", states, lambda b, s: s.withField("stretch", b["stretch"])
        )
        return station_summaries.select("station_id", F.inline(bucket_states))

    def _walk(self) -> Column:
        """Fold a bucket into one step per notification, plus a final step with a null `first`."""

        def make_step(
            quiet_until: Column, position: Column, first_alert: Column
        ) -> Column:
            fields = {
                "quiet_until": quiet_until,
                "position": position,
                "first": first_alert,
            }
            return F.array(
                F.struct(*(value.alias(name) for name, value in fields.items()))
            )

        null_alert = F.lit(None).cast("struct<at bigint, line_id bigint, volume int>")

        def apply_cooldown(steps: Column, group: Column) -> Column:
            emitted = F.slice(steps, 1, F.size(steps) - 1)
            current = F.element_at(steps, -1)
            arrival = group["first"]["at"]
            next_pos = current["position"] + group["alerts"]
            notification = make_step(
                current["quiet_until"], current["position"], group["first"]
            )
            return F.when(
                arrival >= current["quiet_until"],
                F.concat(
                    emitted,
                    notification,
                    make_step(arrival + self.wait, next_pos, null_alert),
                ),
            ).otherwise(
                F.concat(
                    emitted, make_step(current["quiet_until"], next_pos, null_alert)
                )
            )

        return F.aggregate(
            "groups",
            make_step(F.col("quiet_until"), F.col("position"), null_alert),
            apply_cooldown,
        )


def _cooldown_transitions(alert_times: Column, cooldown: int) -> Column:
    """Build a bucket's transition table from its sorted alert times.

    Each entry maps an incoming cooldown expiry of at most `up_to` to the outgoing `quiet_until`.
    """

    @F.arrow_udf("array<struct<up_to bigint, quiet_until bigint>>")
    def compute_transitions(buckets: pa.Array) -> pa.Array:
        times = np.asarray(buckets.flatten())
        bucket_ids = np.asarray(buckets.value_parent_indices())
        # Keys are sorted by (bucket, time), so one search covers every bucket in the Arrow batch.
        alert_keys, expiry_keys = (
            np.rec.fromarrays([bucket_ids, t]) for t in (times, times + cooldown)
        )
        next_idx = np.searchsorted(alert_keys, expiry_keys)
        last_idx = np.where(
            np.append(bucket_ids, -1)[next_idx] == bucket_ids,
            next_idx,
            np.arange(len(times)),
        )
        for _ in range(_COOLDOWNS_PER_BUCKET.bit_length()):
            last_idx = last_idx[last_idx]

        # An incoming cooldown expires within one cooldown period of the bucket's first alert.
        offsets = np.searchsorted(bucket_ids, np.arange(len(buckets) + 1))
        indices = np.arange(len(times))
        max_start_idx = next_idx[offsets[bucket_ids]]
        is_run_end = np.diff(last_idx, append=-1) != 0
        transition_idx = np.flatnonzero(
            (indices == max_start_idx) | (is_run_end & (indices < max_start_idx))
        )
        up_to = times[transition_idx]
        quiet_until = times[last_idx[transition_idx]] + cooldown
        transitions = pa.StructArray.from_arrays(
            [up_to, quiet_until], ["up_to", "quiet_until"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(transition_idx, offsets), transitions
        )

    return compute_transitions(alert_times)


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Notify operators of congestion at most once per station every 15 minutes."""
    return runner.run_feed(spark, data_dir, Cooldown().start).read(NOTIFICATIONS)
