"""Network-wide effects of hour of day, day type and weather on traffic volume."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.weather import CONDITIONS
from kerbcount.models.features import clip_residual, to_log

# A profile has 24 hours for working days, then 24 for weekends and holidays.
PROFILE_HOURS = 48

# Shrinkage prior: effects observed in fewer hours than this are shrunk more than halfway to zero.
_PRIOR_HOURS = 5


def profile_hour(hour: Column) -> Column:
    """Return the profile index of an hour number. Requires an `is_holiday` column."""
    is_day_off = clock.is_weekend(hour) | F.col("is_holiday")
    return clock.hour_of_day(hour) + 24 * is_day_off.cast("int")


def _day_type(hour: Column) -> Column:
    return F.when(F.col("is_holiday"), 0).otherwise(clock.weekday(hour))


@dataclass(frozen=True)
class NetworkEffects:
    """Additive effects on log volume: 68 coefficients, regardless of network size.

    Attributes:
        by_hour: the typical station's baseline for each profile hour.
        by_day: the offset from the baseline on holidays (0) and on each weekday (1 to 7).
        by_condition: the offset from the baseline for each weather condition code.
    """

    by_hour: list[float]
    by_day: list[float]
    by_condition: list[float]

    @classmethod
    def fit(cls, hours: DataFrame) -> "NetworkEffects":
        """Fit the effects in a single pass over hourly rows with a `volume`.

        Residuals are relative to each station's own median, so the effects are not biased by which
        stations happened to report under a given condition, such as snow.
        """
        hour = F.col("hour")
        log_volume = to_log(F.col("volume"))
        baseline = F.median(log_volume).over(
            Window.partitionBy("station_id", profile_hour(hour))
        )
        with_baseline = hours.withColumn("usual", baseline)
        residual = clip_residual(log_volume - F.col("usual"))
        terms = [
            F.struct(
                F.lit(term).alias("term"), index.alias("index"), value.alias("value")
            )
            for term, index, value in [
                ("hour", profile_hour(hour), F.col("usual")),
                ("day", _day_type(hour), residual),
                ("condition", F.col("condition"), residual),
            ]
        ]
        prior_weight = F.when(F.col("term") == "hour", 0).otherwise(_PRIOR_HOURS)
        means = (
            with_baseline.select(F.inline(F.array(*terms)))
            .groupBy("term", "index")
            .agg(F.sum("value") / (F.count("value") + prior_weight))
        )
        effects = {"hour": {}, "day": {}, "condition": {}}
        for term, index, mean in means.collect():
            effects[term][index] = mean
        return cls(
            _impute_profile(effects["hour"]),
            [effects["day"].get(day, 0.0) for day in range(8)],
            [
                effects["condition"].get(code, 0.0)
                for code in range(len(CONDITIONS) + 1)
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NetworkEffects":
        """Load effects written by `save`."""
        return cls(**spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the effects as a single-row Parquet table, overwriting any existing one."""
        columns = [
            _array_literal(values).alias(name) for name, values in asdict(self).items()
        ]
        spark.range(0, 1, numPartitions=1).select(*columns).write.mode(
            "overwrite"
        ).parquet(path)

    def calendar(self, hour: Column) -> Column:
        """Return the typical log volume for an hour number. Requires an `is_holiday` column."""
        return (
            _array_literal(self.by_hour)[profile_hour(hour)]
            + _array_literal(self.by_day)[_day_type(hour)]
        )

    def weather(self) -> Column:
        """Return the additive effect of a row's weather `condition` on log volume."""
        return _array_literal(self.by_condition)[F.col("condition")]


def _array_literal(values: list[float]) -> Column:
    return F.lit(np.array(values))


def _impute_profile(levels: dict[int, float]) -> list[float]:
    """Fill missing hours from the same hour of the other day type, falling back to the mean."""
    mean = sum(levels.values()) / max(len(levels), 1)
    return [
        levels.get(index, levels.get((index + 24) % PROFILE_HOURS, mean))
        for index in range(PROFILE_HOURS)
    ]
