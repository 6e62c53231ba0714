"""Per-station ridge regression of traffic volume on weather measures.

One pass aggregates the sufficient statistics (sums and cross products), so no task needs all of a
station's readings. The four normal equations are then solved within each station's single row.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions.measures import is_plausible
from kerbcount.functions.weather import is_valid
from kerbcount.operators.archive import SLOT_KEYS, station_counts, with_slot
from kerbcount.sources.tables import read_table

FREEZING_KELVIN = 273.15

# Maps each weather measure to the output column for its fitted slope.
SLOPES = {
    "temp": "per_degree",
    "rain_1h": "per_rain_mm",
    "snow_1h": "per_snow_mm",
    "clouds_all": "per_cloud_percent",
}


def fit_sensitivity(
    readings: DataFrame, min_records: int = 100, penalty: float = 1.0
) -> DataFrame:
    """Regress volume residuals (from the mean per station, hour and day type) on weather.

    The L2 penalty makes the solution unique, and gives a constant feature a slope of 0.
    """
    valid_readings = with_slot(station_counts(readings)).filter(is_plausible())
    for measure in SLOPES:
        valid_readings = valid_readings.filter(is_valid(measure))
    celsius_readings = valid_readings.withColumn(
        "temp", F.col("temp") - FREEZING_KELVIN
    )
    sums = _station_sums(celsius_readings).filter(F.col("records") >= min_records)
    solution = _solve_normal_equations(_normal_equations(sums, penalty))

    # Residuals sum to zero, so the prediction at the feature means is zero.
    mean_effect = sum(F.col(f"{x}*y") * F.col(x) / F.col("records") for x in SLOPES)
    slopes = [F.col(f"{x}*y").alias(name) for x, name in SLOPES.items()]
    return solution.select(
        "station_id", "records", (0 - mean_effect).alias("intercept"), *slopes
    )


def _station_sums(df: DataFrame) -> DataFrame:
    """Sum each feature `x` and the products `x*z` and `x*y` per station; y is the residual."""
    terms = {x: F.col(x).cast("double") for x in SLOPES}
    for x, z in itertools.combinations_with_replacement(sorted(SLOPES), 2):
        terms[f"{x}*{z}"] = terms[x] * terms[z]
    slot_stats = df.groupBy(*SLOT_KEYS).agg(
        F.count("*").alias("records"),
        F.avg("volume").alias("usual"),
        *[F.sum(term).alias(name) for name, term in terms.items()],
        *[F.sum(terms[x] * F.col("volume")).alias(f"{x}*y") for x in SLOPES],
        *[F.min(x).alias(f"min_{x}") for x in SLOPES],
        *[F.max(x).alias(f"max_{x}") for x in SLOPES],
    )
    return slot_stats.groupBy("station_id").agg(
        *[F.sum(name).alias(name) for name in ["records", *terms]],
        *[
            F.sum(F.col(f"{x}*y") - F.col(x) * F.col("usual")).alias(f"{x}*y")
            for x in SLOPES
        ],
        *[(F.min(f"min_{x}") < F.max(f"max_{x}")).alias(f"{x}_varies") for x in SLOPES],
    )


def _normal_equations(sums: DataFrame, penalty: float) -> DataFrame:
    """Build the centred, regularized system: `x*z` is the coefficient of slope z in equation x."""
    system = {
        f"{x}*y": F.when(F.col(f"{x}_varies"), F.col(f"{x}*y")).otherwise(0)
        for x in SLOPES
    }
    for x, z in itertools.product(SLOPES, repeat=2):
        centred = F.col("*".join(sorted([x, z]))) - F.col(x) * F.col(z) / F.col(
            "records"
        )
        both_vary = F.col(f"{x}_varies") & F.col(f"{z}_varies")
        system[f"{x}*{z}"] = F.when(both_vary, centred).otherwise(0) + penalty * (
            x == z
        )
    return sums.withColumns(system)


def _solve_normal_equations(system: DataFrame) -> DataFrame:
    """Solve the system by Gauss-Jordan elimination, leaving the slope for x in `x*y`.

    The matrix is positive definite, so it needs no pivoting.
    """
    for pivot in SLOPES:
        updates = {}
        for x, z in itertools.product(SLOPES, [*SLOPES, "y"]):
            scaled = F.col(f"{pivot}*{z}") / F.col(f"{pivot}*{pivot}")
            eliminated = F.col(f"{x}*{z}") - F.col(f"{x}*{pivot}") * scaled
            updates[f"{x}*{z}"] = scaled if x == pivot else eliminated
        system = system.withColumns(updates)
    return system


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's hourly volume change per unit of temperature, rain, snow or cloud."""
    return fit_sensitivity(read_table(spark, data_dir, "readings"))
