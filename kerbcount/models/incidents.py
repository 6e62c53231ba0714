"""Detect crashes and closures on the live feed, ruling out sensor faults, weather and quiet days.

Every ten minutes, each station's traffic is compared with the volume model's prediction, scaled by
the station's baseline level. The level corrects for what the model cannot know: growth since the
archive, a recalibrated counter or a new station. It is initialised from the archive and updated
only in normal periods, so an incident is detected from its first period and for its full duration.
An anomalous period is assigned the first matching cause:

    sensor_fault   most counts are implausible, the counter is stuck, or it reports zero while the
                   next station downstream has normal traffic
    weather        traffic is low, but the reported weather explains the shortfall
    area_wide      traffic is similarly low across the district or network, e.g. on a holiday
    closure        traffic has stopped completely
    blockage       traffic is reduced but not zero, e.g. after a crash

Only the last two are incidents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import is_plausible
from kerbcount.models.features import encode_condition, clip_residual, from_log, to_log
from kerbcount.models.volume import VolumeModel
from kerbcount.operators.archive import drop_null_rows
from kerbcount.sources.storage import work_folder
from kerbcount.sources.tables import read_table
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.lines import readings_and_ticks
from kerbcount.streaming.replay import Replay
from kerbcount.streaming.rules import StationRule

PERIOD = 10 * clock.MINUTE

# The level is a cumulative mean for this many normal periods, then an exponential moving average.
LEVEL_PERIODS = 12

# A shortfall is traffic below this fraction of normal, on a road that normally carries at least
# this many vehicles per hour. The fraction is lower until the feed confirms the archive's level.
SHORTFALL_SHARE = 0.6
UNCONFIRMED_SHORTFALL_SHARE = 0.45
MIN_NORMAL_VOLUME = 200

# A road is considered open if the downstream station has at least this fraction of normal traffic.
UNDISTURBED_SHARE = 0.85

# Minimum sample sizes: readings for a shortfall (pooled across periods if needed), and identical
# readings for a stuck counter.
MIN_READINGS = 2
MIN_STUCK_READINGS = 5

# Number of additional stations a district needs to be weighted equally with the network.
NETWORK_WEIGHT = 0.5

INCIDENT_CAUSES = ("closure", "blockage")

ANOMALIES = Output("anomalies")

# Per-station state: the level and the number of periods it was learned from; the count, residual
# sum and first period of the pending readings; and the repeated volume with its run length.
_STATE_SCHEMA = (
    "struct<level double, learned bigint, waiting bigint, waiting_sum double, since bigint, "
    "constant int, identical bigint>"
)


@dataclass(frozen=True)
class IncidentDetector(StationRule):
    """Detects and classifies feed anomalies using a trained model and station metadata."""

    model: VolumeModel
    stations: DataFrame

    output = ANOMALIES
    memory = f"state {_STATE_SCHEMA}"

    def start(self, app: StreamApp, feed: DataFrame) -> None:
        """Start the query that writes anomalous stations and their `cause` as each period ends."""
        valid_volume = F.when(is_plausible(), F.col("volume"))
        periods = (
            readings_and_ticks(feed, F.col("station_id").isNotNull())
            .groupBy("station_id", F.window("event_time", f"{PERIOD} microseconds"))
            .agg(
                F.count("volume").alias("readings"),
                F.count(valid_volume).alias("plausible"),
                F.avg(valid_volume).alias("volume"),
                F.when(
                    F.min(valid_volume) == F.max(valid_volume), F.min(valid_volume)
                ).alias("constant"),
                F.max(encode_condition("weather")).alias("condition"),
            )
        )
        self.start_on(app, periods.filter(F.col("readings") > 0))

    def advance(self, batch: DataFrame, previous_state: DataFrame) -> DataFrame:
        """Return each station's new `periods` in order, with its `states` before and after each."""
        start = clock.to_micros(clock.from_event_time("window.start"))
        midpoints = batch.withColumn(
            "arrival_ts", clock.from_micros(start + PERIOD // 2)
        )
        period = F.struct(
            clock.floor_div(start, PERIOD).alias("period"),
            (to_log(F.col("volume")) - F.col("expected")).alias("surprise"),
            *[
                "readings",
                "plausible",
                "volume",
                "constant",
                "expected",
                "weather_effect",
            ],
        )
        initial_levels = self.model.profiles.select(
            "station_id", F.lit(0.0).alias("level")
        )
        initial_state = F.expr("struct(level, 0, 0, 0, NULL, NULL, 0)").cast(
            _STATE_SCHEMA
        )

        def append_next_state(states: Column, period: Column) -> Column:
            return F.array_append(
                states, _PeriodSignals(F.element_at(states, -1), period).next_state()
            )

        states = F.aggregate(
            "periods", F.array(F.coalesce("state", initial_state)), append_next_state
        )
        return (
            self.model.score_readings(midpoints)
            .groupBy("station_id")
            .agg(F.sort_array(F.collect_list(period)).alias("periods"))
            .join(initial_levels, "station_id", "left")
            .join(previous_state, "station_id", "left")
            .select("station_id", "periods", states.alias("states"))
        )

    def findings(self, updated: DataFrame) -> DataFrame:
        def summarize_period(period: Column, index: Column) -> Column:
            return _PeriodSignals(F.get("states", index), period).summary()

        station_metadata = self.stations.select(
            "station_id", "district", "next_station_id"
        )
        periods = updated.join(station_metadata, "station_id", "left").select(
            "station_id",
            F.array("district").alias("area"),
            F.coalesce("next_station_id", "station_id").alias("next_station_id"),
            F.inline(F.transform("periods", summarize_period)),
        )
        # Use the upper median so an incident at one of two stations does not look area-wide.
        median_change = -F.percentile_approx(-F.col("change"), 0.5)
        peer_count = F.greatest(F.count("change") - 1, F.lit(0))
        districts = periods.groupBy("area", "period").agg(
            F.coalesce(median_change, F.lit(0.0)).alias("own"),
            (peer_count / (peer_count + NETWORK_WEIGHT)).alias("trust"),
        )
        network_change = median_change * peer_count / (peer_count + NETWORK_WEIGHT)
        areas = districts.join(
            periods.groupBy("period").agg(network_change.alias("overall")), "period"
        )
        area_change = F.expr("trust * own + (1 - trust) * overall").alias("area_change")
        downstream = periods.select("station_id", "period", "change").toDF(
            "next_station_id", "period", "downstream_change"
        )
        classified = (
            periods.join(
                areas.select("area", "period", area_change), ["area", "period"]
            )
            .join(downstream, ["next_station_id", "period"], "left")
            .withColumn("cause", _classify_cause())
        )
        columns = ["since", "period", "cause", "readings", "volume", "normal_volume"]
        return drop_null_rows(classified, "cause").select("station_id", *columns)

    def remember(self, updated: DataFrame) -> DataFrame:
        return updated.select("station_id", F.element_at("states", -1).alias("state"))


class _PeriodSignals:
    """Anomaly signals for one period, computed from the station's previous state."""

    def __init__(self, state: Column, period: Column):
        self.state, self.period = state, period
        residual_sum = F.coalesce(period["plausible"] * period["surprise"], F.lit(0.0))
        self.pooled = state["waiting"] + period["plausible"]
        self.pooled_sum = state["waiting_sum"] + residual_sum
        self.since = F.coalesce(state["since"], period["period"])
        self.surprise = F.when(
            self.pooled >= MIN_READINGS, self.pooled_sum / self.pooled
        )
        self.change = self.surprise - state["level"]
        share = F.when(state["learned"] > 0, SHORTFALL_SHARE).otherwise(
            UNCONFIRMED_SHORTFALL_SHARE
        )
        self.limit = F.log(share)

        prior_run_length = F.when(
            period["constant"] == state["constant"], state["identical"]
        ).otherwise(0)
        self.identical = F.nvl2(
            period["constant"], prior_run_length + period["readings"], F.lit(0)
        )
        is_stuck = (self.identical >= MIN_STUCK_READINGS) & (period["constant"] > 0)
        self.is_faulty = is_stuck | (period["plausible"] * 2 < period["readings"])

    def summary(self) -> Column:
        """Return a struct of the period's fields and the signals used to classify its cause."""
        level = F.coalesce(self.state["level"], F.lit(0.0))
        derived_fields = {
            "since": F.when(self.is_faulty, self.period["period"]).otherwise(
                self.since
            ),
            "change": self.change,
            "limit": self.limit,
            "is_faulty": self.is_faulty,
            "normal_volume": from_log(self.period["expected"] + level),
        }
        passthrough_fields = [
            "period",
            "readings",
            "volume",
            "constant",
            "weather_effect",
        ]
        fields = {
            name: self.period[name] for name in passthrough_fields
        } | derived_fields
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def next_state(self) -> Column:
        """Return the state after this period. Faults and shortfalls do not update the level."""
        level = self.state["level"]
        learned_periods = self.state["learned"]
        meets_threshold = F.coalesce(
            self.change >= self.limit, self.surprise.isNotNull()
        )
        is_normal = meets_threshold & ~self.is_faulty
        updated_level = level + clip_residual(self.change) / F.least(
            learned_periods + 1, F.lit(LEVEL_PERIODS)
        )
        is_pending = self.surprise.isNull() & ~self.is_faulty
        return F.struct(
            F.when(~is_normal, level)
            .when(learned_periods == 0, self.surprise)
            .otherwise(updated_level),
            learned_periods + is_normal.cast("int"),
            F.when(is_pending, self.pooled).otherwise(0),
            F.when(is_pending, self.pooled_sum).otherwise(0),
            F.when(is_pending, self.since),
            self.period["constant"],
            self.identical,
        ).cast(_STATE_SCHEMA)


def _classify_cause() -> Column:
    change = F.col("change")
    threshold = F.col("limit")
    is_zero_volume = F.col("constant") == 0
    road_is_open = F.exp("downstream_change") >= UNDISTURBED_SHARE
    return (
        F.when(F.col("is_faulty"), "sensor_fault")
        .when(change.isNull() | (F.col("normal_volume") < MIN_NORMAL_VOLUME), None)
        .when(
            change >= threshold,
            F.when(change + F.col("weather_effect") < threshold, "weather"),
        )
        .when(change - F.col("area_change") >= threshold, "area_wide")
        .when(is_zero_volume & road_is_open, "sensor_fault")
        .when(is_zero_volume, "closure")
        .otherwise("blockage")
    )


def read_events(app: StreamApp) -> DataFrame:
    """Merge a station's consecutive periods with the same cause into events.

    Closures rarely align with period boundaries, so adjacent blockage periods are merged into them.
    """
    is_incident = F.col("cause").isin(*INCIDENT_CAUSES)
    window = Window.partitionBy("station_id", "kind").orderBy("period")
    runs = (
        app.read(ANOMALIES)
        .withColumn("kind", F.when(is_incident, "incident").otherwise(F.col("cause")))
        .withColumn("opens", F.col("since") > F.lag("period").over(window) + 1)
        .withColumn("run", F.count_if("opens").over(window))
    )
    events = runs.groupBy("station_id", "kind", "run").agg(
        F.max_by("cause", F.col("cause") == "closure").alias("cause"),
        F.bool_or(is_incident).alias("is_incident"),
        clock.from_micros(F.min("since") * PERIOD).alias("start_ts"),
        clock.from_micros((F.max("period") + 1) * PERIOD).alias("end_ts"),
        F.sum("readings").alias("readings"),
        F.avg("volume").alias("observed_volume"),
        F.avg("normal_volume").alias("normal_volume"),
    )
    return events.drop("kind", "run")


def incident_detection(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Train the volume model on the archive, then detect and classify anomalies on the feed."""
    readings = read_table(spark, data_dir, "readings")
    model = VolumeModel.train_on_archive(readings, work_folder(spark, "volume_model"))
    detector = IncidentDetector(model, read_table(spark, data_dir, "stations"))
    return read_events(
        runner.run_feed(spark, data_dir, detector.start, close_windows=True)
    )
