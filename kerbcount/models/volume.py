"""Predict a station's traffic volume from calendar and weather features.

Expected log volume is the sum of the network effects and a per-station offset for each hour of a
working or non-working day. The offsets are medians, so they are robust to stuck counters and
incidents in the training data. They scale with the network, so they are stored in a joinable table.
"""

import functools
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import is_plausible
from kerbcount.models.backtest import (
    TEST_START,
    is_test_hour,
    report_backtest,
    with_profile_baseline,
)
from kerbcount.models.features import (
    encode_condition,
    from_log,
    build_hourly_features,
    to_log,
    with_holidays,
)
from kerbcount.models.network_effects import PROFILE_HOURS, NetworkEffects, profile_hour
from kerbcount.operators.archive import drop_null_rows
from kerbcount.operators.feed import parse_wire
from kerbcount.session import bounded_tasks
from kerbcount.sources.storage import materialize, scratch_folder, store, work_folder
from kerbcount.sources.tables import read_table
from kerbcount.streaming.app import FeedRunner, Output, StreamApp
from kerbcount.streaming.replay import Replay

SCORED_READINGS = Output("scored_readings")


@dataclass(frozen=True)
class VolumeModel:
    """Network effects plus a `profile` array of offsets for each `station_id`."""

    effects: NetworkEffects
    profiles: DataFrame

    @classmethod
    def train(cls, hours: DataFrame, path: str) -> "VolumeModel":
        """Fit on hourly rows with `volume`, `condition` and `is_holiday`, and save to `path`."""
        effects = NetworkEffects.fit(hours)
        effects.save(hours.sparkSession, f"{path}/effects")

        hour = F.col("hour")
        residual = to_log(F.col("volume")) - effects.calendar(hour) - effects.weather()
        station_offsets = (
            drop_null_rows(hours, "station_id")
            .repartition("station_id")
            .groupBy("station_id", profile_hour(hour).alias("index"))
            .agg(F.median(residual).alias("departure"))
            .groupBy("station_id")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("index", "departure"))
                ).alias("seen"),
                F.avg("departure").alias("level"),
            )
        )
        profile = F.transform(
            F.sequence(F.lit(0), F.lit(PROFILE_HOURS - 1)),
            lambda index: F.coalesce(F.try_element_at("seen", index), "level"),
        )
        profiles = station_offsets.select("station_id", profile.alias("profile"))
        return cls(effects, store(profiles, f"{path}/profiles", "overwrite"))

    @classmethod
    def train_on_archive(cls, readings: DataFrame, path: str) -> "VolumeModel":
        """Train on all readings with a timestamp and a plausible volume."""
        valid = readings.filter(is_plausible("traffic_volume"))
        with bounded_tasks(readings), scratch_folder(
            readings.sparkSession, "training"
        ) as scratch_dir:
            return cls.train(
                materialize(
                    with_holidays(build_hourly_features(valid), valid), scratch_dir
                ),
                path,
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VolumeModel":
        """Load a saved model."""
        effects = NetworkEffects.load(spark, f"{path}/effects")
        return cls(effects, spark.read.parquet(f"{path}/profiles"))

    def score_hours(self, hours: DataFrame) -> DataFrame:
        """Add the `expected` log volume. Unseen stations fall back to the network effects."""
        expected = self._in_any_weather(F.col("hour")) + self.effects.weather()
        return (
            self._with_profile(hours).withColumn("expected", expected).drop("profile")
        )

    def score_readings(self, readings: DataFrame) -> DataFrame:
        """Add the `expected` log volume at `arrival_ts` and its `weather_effect` component.

        The profile is linearly interpolated between hours. The feed has no holiday flag, so every
        day is treated as a non-holiday.
        """
        features = {"hour": clock.hour_number("arrival_ts"), "is_holiday": F.lit(False)}
        hour = F.col("hour")
        hour_fraction = F.minute("arrival_ts") / 60
        current_level = self._in_any_weather(hour)
        next_level = self._in_any_weather(hour + 1)
        level = (1 - hour_fraction) * current_level + hour_fraction * next_level
        weather_effect = self.effects.weather()
        scores = {"expected": level + weather_effect, "weather_effect": weather_effect}
        scored = self._with_profile(readings.withColumns(features)).withColumns(scores)
        return scored.drop("profile", *features)

    def _with_profile(self, df: DataFrame) -> DataFrame:
        return df.join(self.profiles, "station_id", "left")

    def _in_any_weather(self, hour: Column) -> Column:
        station_offset = F.coalesce(F.col("profile")[profile_hour(hour)], F.lit(0.0))
        return self.effects.calendar(hour) + station_offset


def backtest_volumes(
    readings: DataFrame, output: str, test_start: date = TEST_START
) -> DataFrame:
    """Train on the hours before `test_start`, save the model, and predict all later hours."""
    observed = drop_null_rows(
        build_hourly_features(drop_null_rows(readings, "station_id")), "volume"
    )
    with bounded_tasks(readings), scratch_folder(
        readings.sparkSession, "training"
    ) as scratch_dir:
        hours = materialize(with_holidays(observed, readings), scratch_dir)
        training = hours.filter(~is_test_hour(test_start))
        model = VolumeModel.train(training, f"{output}/model")
        predictions = model.score_hours(hours.filter(is_test_hour(test_start))).select(
            "station_id",
            "hour",
            "volume",
            from_log(F.col("expected")).alias("predicted_volume"),
        )
        scored = with_profile_baseline(predictions, training)
        return report_backtest(scored, output, "volume", "predicted_volume")


def start_scoring(app: StreamApp, feed: DataFrame, model_path: str) -> None:
    """Write every plausible reading with the `expected_volume` predicted by the saved model."""
    model = VolumeModel.load(app.spark, model_path)
    readings = parse_wire(feed).filter(is_plausible())
    scored = model.score_readings(
        readings.withColumn("condition", encode_condition("weather"))
    )
    expected_volume = from_log(F.col("expected")).alias("expected_volume")
    app.write(
        SCORED_READINGS,
        scored.select("line_id", "station_id", "volume", expected_volume),
    )


def volume_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Model hourly volume from station, calendar and weather, and backtest on a later year."""
    readings = read_table(spark, data_dir, "readings")
    return backtest_volumes(readings, output or work_folder(spark, "volume_model"))


def stream_model_scoring(
    spark: SparkSession, data_dir: str, runner: FeedRunner = Replay()
) -> DataFrame:
    """Add the expected volume to each live reading, using a model trained on the archive."""
    model_path = work_folder(spark, "volume_model")
    VolumeModel.train_on_archive(read_table(spark, data_dir, "readings"), model_path)
    start_query = functools.partial(start_scoring, model_path=model_path)
    return runner.run_feed(spark, data_dir, start_query).read(SCORED_READINGS)
