"""Estimate annual average daily traffic (AADT) from short counts of a few weeks.

Permanent (year-round) stations provide an expansion factor for each date, which captures seasonal,
day-of-week and holiday effects. That factor is applied to the other stations' daily totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import is_plausible
from kerbcount.operators.archive import station_hours
from kerbcount.sources.storage import materialize
from kerbcount.sources.tables import read_table

_STATION_YEAR = ["station_id", "count_year"]


def expand_short_counts(hourly_volumes: DataFrame) -> DataFrame:
    """Estimate `annual_daily_traffic` per station and year that has a complete day with traffic."""
    daily_totals = materialize(
        hourly_volumes.groupBy("station_id", clock.date_of("hour").alias("date"))
        .agg(F.count("*").alias("hours"), F.sum("volume").alias("total"))
        .filter("hours = 24 AND total > 0")
        .withColumn("count_year", F.year("date"))
    )
    # Weight months equally, regardless of how many complete days each has.
    annual_averages = (
        daily_totals.groupBy(*_STATION_YEAR, F.month("date"))
        .agg(F.avg("total").alias("mean"))
        .groupBy(*_STATION_YEAR)
        .agg(F.when(F.count("*") == 12, F.avg("mean")).alias("level"))
    )
    permanent_station_days = daily_totals.join(
        annual_averages.filter("level IS NOT NULL"), _STATION_YEAR
    )
    factors = permanent_station_days.groupBy("date").agg(
        (F.sum("level") / F.sum("total")).alias("factor")
    )
    expanded = (
        daily_totals.join(materialize(factors), "date", "left")
        .groupBy(*_STATION_YEAR)
        .agg(
            F.count("*").alias("complete_days"),
            F.count("factor").alias("factored_days"),
            F.avg(F.col("total") * F.col("factor")).alias("expanded"),
        )
    )
    return expanded.join(annual_averages, _STATION_YEAR).select(
        *_STATION_YEAR,
        F.col("level").isNotNull().alias("is_permanent"),
        "complete_days",
        "factored_days",
        F.coalesce("level", "expanded").alias("annual_daily_traffic"),
    )


def short_count_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual average daily traffic for stations with only a few weeks of counts."""
    readings = read_table(spark, data_dir, "readings").filter(
        is_plausible("traffic_volume")
    )
    return expand_short_counts(station_hours(readings))
