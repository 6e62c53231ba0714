"""Evaluate a model's predictions on held-out hours against a simple baseline."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.sources.storage import store

log = logging.getLogger(__name__)

# Backtests train on the hours before this day and test on the rest.
TEST_START = date(2024, 1, 1)


def is_test_hour(test_start: date) -> Column:
    """Return whether `hour` falls on or after `test_start`."""
    return clock.date_of("hour") >= test_start


def with_profile_baseline(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the baseline column `yardstick`: the training mean per station and hour of day.

    Falls back to the overall training mean.
    """
    (overall_mean,) = train_df.agg(F.avg("volume")).first()
    hour_of_day = clock.hour_of_day("hour").alias("hour_of_day")
    means = train_df.groupBy("station_id", hour_of_day).agg(
        F.avg("volume").alias("yardstick")
    )
    joined = test_df.select("*", hour_of_day).join(
        means, ["station_id", "hour_of_day"], "left"
    )
    return joined.fillna({"yardstick": overall_mean or 0.0}).drop("hour_of_day")


def report_backtest(
    scored: DataFrame,
    output: str,
    label_col: str,
    prediction_col: str,
    loss: Callable[[Column], Column] = F.abs,
) -> DataFrame:
    """Write the test rows, then write and log the mean loss of the model and `yardstick` baseline.

    Overwrites the `predictions` and `errors` tables under `output`. Returns the predictions, with
    `hour` converted to `hour_start` and the baseline column dropped.
    """
    renamed = scored.withColumnRenamed("hour", "hour_start")
    timestamped = renamed.withColumn("hour_start", clock.hour_start("hour_start"))
    predictions = store(timestamped, f"{output}/predictions", "overwrite")
    actual = F.col(label_col).cast("double")
    errors = predictions.agg(
        F.count("*").alias("test_rows"),
        F.avg(loss(F.col(prediction_col) - actual)).alias("model_error"),
        F.avg(loss(F.col("yardstick") - actual)).alias("yardstick_error"),
    )
    metrics = store(errors, f"{output}/errors", "overwrite").first()
    log.info(
        "Backtest of %s on %d rows: error %s, yardstick %s", prediction_col, *metrics
    )
    return predictions.drop("yardstick")
