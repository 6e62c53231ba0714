"""Decompose volume into multiplicative factors for station, hour, weekday and weather.

Uses iterative proportional fitting: each factor in turn is updated so that the modelled volume for
its label matches the observed volume. Readings are scanned once and aggregated into a contingency
table that stays partitioned by station. Station and weather factors grow with the data and remain
distributed. Only the 24 hour factors and 7 weekday factors are held in arrays on the driver.
"""

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import is_plausible
from kerbcount.operators.archive import drop_null_rows, station_counts
from kerbcount.operators.averages import rollup_totals, totals_by
from kerbcount.sources.storage import materialize, scratch_folder
from kerbcount.sources.tables import read_table

NUM_ITERATIONS = 10


@dataclass
class _CalendarFactors:
    """Factors indexed by hour of day (0 to 23) and by weekday (1 to 7)."""

    by_hour: np.ndarray = field(default_factory=lambda: np.ones(24))
    by_weekday: np.ndarray = field(default_factory=lambda: np.ones(8))

    def hour(self) -> Column:
        return F.lit(self.by_hour)[F.col("hour")]

    def weekday(self) -> Column:
        return F.lit(self.by_weekday)[F.col("weekday")]

    def update(self, marginals: DataFrame) -> None:
        """Refit the hour factors and then the weekday factors, collecting at most 168 rows."""
        sums = marginals.groupBy("hour", "weekday").agg(
            F.sum("total_volume"), F.sum(F.col("weight") * F.col("weather_factor"))
        )
        volume, weight = np.zeros((2, 24, 8))
        for hour, weekday, *cell_totals in sums.collect():
            volume[hour, weekday], weight[hour, weekday] = cell_totals
        self.by_hour = _safe_divide(volume.sum(axis=1), weight @ self.by_weekday)
        self.by_weekday = _safe_divide(volume.sum(axis=0), self.by_hour @ weight)


def _safe_divide(volume: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.divide(volume, weight, out=np.ones_like(volume), where=weight > 0)


def fit_factors(readings: DataFrame, num_iterations: int = NUM_ITERATIONS) -> DataFrame:
    """Return `records` and the fitted, unnormalized `factor` for each `dimension` and `label`."""
    cells = (
        _aggregate_cells(readings)
        .repartition("station")
        .sortWithinPartitions("station")
        .persist()
    )
    try:
        with scratch_folder(readings.sparkSession, "factors") as scratch_dir:
            return materialize(_run_fit_iterations(cells, num_iterations, scratch_dir))
    finally:
        cells.unpersist()


def _aggregate_cells(readings: DataFrame) -> DataFrame:
    valid_readings = station_counts(drop_null_rows(readings, "weather_main"))
    return totals_by(
        valid_readings.filter(is_plausible() & (F.col("volume") > 0)),
        F.col("station_id").alias("station"),
        clock.hour_of_day("hour").alias("hour"),
        clock.weekday("hour").alias("weekday"),
        F.col("weather_main").alias("weather"),
    )


def _run_fit_iterations(
    cells: DataFrame, num_iterations: int, scratch_dir: str
) -> DataFrame:
    calendar = _CalendarFactors()
    station_window = Window.partitionBy("station")
    current = cells.withColumn("weather_factor", F.lit(1.0))
    for _ in range(num_iterations):
        weight = (
            F.col("records")
            * calendar.hour()
            * calendar.weekday()
            * F.col("weather_factor")
        )
        station_factor = F.sum("total_volume").over(station_window) / F.sum(
            weight
        ).over(station_window)
        fitted = current.withColumn("station_factor", station_factor)

        # The other three updates need only the sums over all stations.
        marginals = fitted.groupBy("hour", "weekday", "weather").agg(
            F.sum("records").alias("records"),
            F.sum("total_volume").alias("total_volume"),
            F.sum(F.col("records") * F.col("station_factor")).alias("weight"),
            F.first("weather_factor").alias("weather_factor"),
        )
        marginals = materialize(marginals, scratch_dir)
        calendar.update(marginals)
        modelled_volume = F.sum(F.col("weight") * calendar.hour() * calendar.weekday())
        weather_factors = marginals.groupBy("weather").agg(
            F.sum("records").alias("records"),
            (F.sum("total_volume") / modelled_volume).alias("weather_factor"),
        )
        current = cells.join(weather_factors.drop("records"), "weather")

    station_factors = rollup_totals(fitted, "station", "station_factor")
    return (
        _factor_rows(station_factors, "station", F.col("station_factor"))
        .union(_factor_rows(rollup_totals(marginals, "hour"), "hour", calendar.hour()))
        .union(
            _factor_rows(
                rollup_totals(marginals, "weekday"), "weekday", calendar.weekday()
            )
        )
        .union(_factor_rows(weather_factors, "weather", F.col("weather_factor")))
    )


def _factor_rows(df: DataFrame, dimension: str, factor: Column) -> DataFrame:
    return df.select(
        F.lit(dimension).alias("dimension"),
        F.col(dimension).cast("string").alias("label"),
        "records",
        factor.alias("factor"),
    )


def volume_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit station, hour, weekday and weather factors for comparing and expanding short counts."""
    return fit_factors(read_table(spark, data_dir, "readings"))
