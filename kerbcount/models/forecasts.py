"""Day-ahead and hour-ahead forecasts that use only data available at forecast time.

Both are based on a station's recent level for the target hour. Every window frame ends before that
hour, which prevents look-ahead leakage in backtests. Holidays are not used as a feature because
the archive only marks them on the day itself.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import is_congested
from kerbcount.models.backtest import TEST_START, is_test_hour, report_backtest
from kerbcount.models.features import (
    clip_residual,
    from_log,
    build_hourly_features,
    to_log,
)
from kerbcount.models.network_effects import NetworkEffects, profile_hour
from kerbcount.operators.archive import drop_null_rows
from kerbcount.session import bounded_tasks
from kerbcount.sources.storage import materialize, scratch_folder, work_folder
from kerbcount.sources.tables import read_table

# An hour's expected level is its median over this many preceding days of the same day type.
RECENT_DAYS = 9

# Fraction of the previous day's mean residual that carries over into the forecast.
DAILY_RESIDUAL_WEIGHT = 0.5


def backtest_days(
    readings: DataFrame, output: str, test_start: date = TEST_START
) -> DataFrame:
    """Forecast, as of midnight, each hour from `test_start` that was also observed a day before."""
    is_test = is_test_hour(test_start)
    with bounded_tasks(readings), scratch_folder(
        readings.sparkSession, "forecast"
    ) as scratch_dir:
        hourly = _materialize_observed_hours(readings, scratch_dir)
        forecasts = _with_forecast(
            hourly, _train_effects(hourly.filter(~is_test), output)
        )
        scored = forecasts.filter(
            is_test & (F.col("before.hour") == F.col("hour") - 24)
        ).select(
            "station_id",
            "hour",
            "volume",
            F.col("before.volume").alias("previous_day_volume"),
            "forecast_volume",
            F.col("before.volume").alias("yardstick"),
        )
        return report_backtest(scored, output, "volume", "forecast_volume")


def forecast_coming_day(readings: DataFrame) -> DataFrame:
    """Return `forecast_volume` for the 24 hours following each station's last observed day."""
    midnight = (clock.day_number(F.max("hour")).cast("long") + 1) * 24
    with bounded_tasks(readings), scratch_folder(
        readings.sparkSession, "forecast"
    ) as scratch_dir:
        hourly = _materialize_observed_hours(readings, scratch_dir)
        future_hours = (
            hourly.groupBy("station_id", "is_holiday")
            .agg(F.sequence(midnight, midnight + 23).alias("hour"))
            .withColumn("hour", F.explode("hour"))
        )
        timeline = hourly.unionByName(future_hours, allowMissingColumns=True)
        forecasts = _with_forecast(timeline, NetworkEffects.fit(hourly))
        hour_start = clock.hour_start("hour").alias("hour_start")
        next_day_forecasts = forecasts.filter(F.col("volume").isNull())
        return materialize(
            next_day_forecasts.select("station_id", hour_start, "forecast_volume")
        )


def backtest_congestion(
    readings: DataFrame, output: str, test_start: date = TEST_START
) -> DataFrame:
    """Predict congestion probability for each hour from `test_start` that follows an observed hour.

    Fits a logistic regression on the hour's expected log volume, assuming unchanged weather, and
    the previous hour's residual. Reports the mean squared error (Brier score).
    """
    previous = F.lag(F.struct("hour", "volume", "level", "weather_effect", "surprise"))
    expected = (
        F.col("calendar")
        + F.coalesce("usual", "before.level")
        + F.col("before.weather_effect")
    )
    features = F.array(expected, F.coalesce("before.surprise", F.lit(0.0)))
    is_test = is_test_hour(test_start)
    with bounded_tasks(readings), scratch_folder(
        readings.sparkSession, "forecast"
    ) as scratch_dir:
        hourly = _materialize_observed_hours(readings, scratch_dir)
        examples = (
            _with_recent_levels(hourly, _train_effects(hourly.filter(~is_test), output))
            .withColumn(
                "before",
                previous.over(Window.partitionBy("station_id").orderBy("hour")),
            )
            .filter(F.col("before.hour") == F.col("hour") - 1)
            .select(
                "station_id",
                "hour",
                is_congested().alias("congested"),
                is_congested("before.volume").cast("double").alias("yardstick"),
                features.alias("features"),
            )
        )
        examples = materialize(examples, scratch_dir)
        scored = _classify(
            examples.filter(~is_test), examples.filter(is_test), f"{output}/model"
        )
        scored = scored.drop("features")
        return report_backtest(
            scored, output, "congested", "probability", loss=_squared
        )


def _classify(train_df: DataFrame, test_df: DataFrame, model_path: str) -> DataFrame:
    """Add `probability` to the test rows, falling back to the baseline if `train_df` is empty."""
    if train_df.isEmpty():
        return test_df.withColumn("probability", F.col("yardstick"))
    labelled = train_df.select(
        array_to_vector("features"), F.col("congested").cast("double")
    )
    classifier = LogisticRegression(regParam=1e-4).fit(
        labelled.toDF("features", "label")
    )
    classifier.write().overwrite().save(f"{model_path}/classifier")

    # Avoid `transform`: it serializes the training summary, which references the session. Spark 4.1
    # cannot serialize a session once any of its jobs has observed metrics.
    terms = [
        F.col("features")[i] * float(w) for i, w in enumerate(classifier.coefficients)
    ]
    return test_df.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, classifier.intercept)))
    )


def _materialize_observed_hours(readings: DataFrame, scratch_dir: str) -> DataFrame:
    observed = drop_null_rows(
        build_hourly_features(drop_null_rows(readings, "station_id")), "volume"
    )
    return materialize(observed, scratch_dir).withColumn("is_holiday", F.lit(False))


def _train_effects(hourly: DataFrame, output: str) -> NetworkEffects:
    effects = NetworkEffects.fit(hourly)
    effects.save(hourly.sparkSession, f"{output}/model/effects")
    return effects


def _with_forecast(hourly: DataFrame, effects: NetworkEffects) -> DataFrame:
    """Add `forecast_volume`, computed from earlier days only.

    Also adds `before`, the station's previous record for the same hour of day.
    """
    same_hour = Window.partitionBy("station_id", clock.hour_of_day("hour")).orderBy(
        "hour"
    )
    by_day = Window.partitionBy("station_id").orderBy(clock.day_number("hour"))
    previous_day = by_day.rangeBetween(-1, -1)
    lag_features = {
        "before": F.lag(F.struct("hour", "volume", "level")).over(same_hour),
        "last_level": F.avg("level").over(previous_day),
        "trend": F.coalesce(F.avg("surprise").over(previous_day), F.lit(0.0)),
    }
    level = F.coalesce(
        "usual", "before.level", "last_level"
    ) + DAILY_RESIDUAL_WEIGHT * F.col("trend")
    forecast = from_log(F.col("calendar") + level).alias("forecast_volume")
    return (
        _with_recent_levels(hourly, effects)
        .withColumns(lag_features)
        .select("*", forecast)
    )


def _with_recent_levels(hourly: DataFrame, effects: NetworkEffects) -> DataFrame:
    """Decompose each hour's log volume into `calendar`, `weather_effect` and the station's `level`.

    `usual` is the rolling median of that level over recent days (null on the first), and `surprise`
    is the clipped residual from it.
    """
    calendar = effects.calendar(F.col("hour"))
    weather = effects.weather()
    level = to_log(F.col("volume")) - calendar - weather
    same_slot = Window.partitionBy("station_id", profile_hour(F.col("hour"))).orderBy(
        "hour"
    )
    recent_days = same_slot.rowsBetween(-RECENT_DAYS, -1)
    return (
        hourly.repartition("station_id")
        .withColumns({"calendar": calendar, "weather_effect": weather, "level": level})
        .withColumn("usual", F.percentile("level", 0.5).over(recent_days))
        .withColumn("surprise", clip_residual(F.col("level") - F.col("usual")))
    )


def _squared(error: Column) -> Column:
    return error * error


def day_ahead_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest each station's hourly day-ahead forecast over the last year."""
    readings = read_table(spark, data_dir, "readings")
    return backtest_days(readings, output or work_folder(spark, "day_ahead"))


def coming_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the day after each station's last observation, using the backtested method."""
    return forecast_coming_day(read_table(spark, data_dir, "readings"))


def next_hour_congestion_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each station's congestion probability one hour ahead."""
    readings = read_table(spark, data_dir, "readings")
    return backtest_congestion(readings, output or work_folder(spark, "next_hour"))
