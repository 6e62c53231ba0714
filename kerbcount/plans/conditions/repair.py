"""Clean and impute hourly station weather, assuming similar weather across a district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.weather import VALID_RANGES, is_valid
from kerbcount.operators.archive import drop_null_rows
from kerbcount.operators.histograms import exact_medians
from kerbcount.session import bounded_tasks
from kerbcount.sources.storage import materialize
from kerbcount.sources.tables import read_table

MEASURES = list(VALID_RANGES)


def repair_measures(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return medians of valid measures per station-hour, falling back to the district median.

    `repaired` counts the imputed measures. Stations without a district are not imputed and do not
    contribute to district medians.
    """
    cleaned = drop_null_rows(readings, "station_id", "date_time").select(
        "station_id",
        clock.hour_number("date_time").alias("hour"),
        *[F.when(is_valid(name), F.col(name)).alias(name) for name in MEASURES],
    )
    with bounded_tasks(readings):
        medians = exact_medians(cleaned, ["station_id", "hour"], MEASURES)
        medians = materialize(
            medians.join(
                stations.select("station_id", "district"), "station_id", "left"
            )
        )
        district_medians = exact_medians(
            drop_null_rows(medians, "district"), ["district", "hour"], MEASURES
        )
        fallback_struct = F.struct(*MEASURES).alias("nearby")
        fallbacks = materialize(
            district_medians.select("district", "hour", fallback_struct)
        )

    # Complete rows need no imputation, so they skip the join and avoid another shuffle and sort.
    incomplete = medians.filter(" OR ".join(f"{name} IS NULL" for name in MEASURES))
    hourly = incomplete.join(fallbacks, ["district", "hour"], "left").unionByName(
        drop_null_rows(medians, *MEASURES), allowMissingColumns=True
    )
    imputed_flags = [
        F.col(name).isNull() & F.col("nearby")[name].isNotNull() for name in MEASURES
    ]
    return hourly.select(
        "station_id",
        clock.hour_start("hour").alias("hour_start"),
        *[F.coalesce(name, F.col("nearby")[name]).alias(name) for name in MEASURES],
        sum(flag.cast("int") for flag in imputed_flags).alias("repaired"),
    )


def weather_measure_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or out-of-range weather measures from other stations in the district."""
    readings = read_table(spark, data_dir, "readings")
    return repair_measures(readings, read_table(spark, data_dir, "stations"))
