"""Impute volumes for outages that are too long to interpolate."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.models.features import (
    clip_residual,
    from_log,
    build_hourly_features,
    to_log,
    with_holidays,
)
from kerbcount.models.volume import VolumeModel
from kerbcount.operators.archive import drop_null_rows
from kerbcount.session import bounded_tasks
from kerbcount.sources.storage import materialize, scratch_folder
from kerbcount.sources.tables import read_table

# A road's counting campaign is over when none of its stations has reported for this long.
CAMPAIGN_GAP_HOURS = 7 * 24

# The station correction is estimated from this many days on either side of an outage.
NEARBY_DAYS = 2

# Shrinkage priors: the number of observed hours at which a correction gets half weight.
_ROAD_PRIOR_WEIGHT = 1
_STATION_PRIOR_WEIGHT = 96


def impute_invalid_hours(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return an `estimated_volume` for each station-hour with readings but no plausible volume."""
    return _impute_volumes(
        build_hourly_features(drop_null_rows(readings, "station_id")),
        readings,
        stations,
    )


def impute_outage_hours(
    readings: DataFrame, stations: DataFrame, max_gap_hours: int = CAMPAIGN_GAP_HOURS
) -> DataFrame:
    """Like `impute_invalid_hours`, but also fill gaps of any length within a counting campaign.

    Most roads are only counted in campaigns, and hours between campaigns are not treated as
    missing. A station with no known road is treated as its own road.
    """
    observed = build_hourly_features(drop_null_rows(readings, "station_id"))
    fallback_key = F.when(F.col("road").isNull(), F.col("station_id"))
    site_hours = observed.join(
        stations.select("station_id", "road"), "station_id", "left"
    ).select(
        "station_id",
        "hour",
        F.struct("road", fallback_key.alias("alone")).alias("site"),
    )
    next_hour = F.lead("hour").over(Window.partitionBy("site").orderBy("hour"))
    end_hour = F.when(
        next_hour - F.col("hour") - 1 <= max_gap_hours, next_hour - 1
    ).otherwise(F.col("hour"))
    campaigns = (
        site_hours.select("site", "hour")
        .distinct()
        .withColumn("last", end_hour)
        .select("site", F.explode(F.sequence("hour", "last")).alias("hour"))
        .groupBy("site", clock.day_number("hour").alias("day"))
        .agg(F.collect_list("hour").alias("counted"))
    )
    gap_days = F.sequence(clock.day_number("hour"), clock.day_number("resumed"))
    gap_hours = F.filter(
        "counted", lambda hour: (hour > F.col("hour")) & (hour < F.col("resumed"))
    )
    station_window = Window.partitionBy("station_id").orderBy("hour")
    missing = (
        site_hours.withColumn("resumed", F.lead("hour").over(station_window))
        .filter("resumed > hour + 1")
        .withColumn("day", F.explode(gap_days))
        .join(campaigns, ["site", "day"])
        .select(
            "station_id",
            F.explode(gap_hours).alias("hour"),
            F.lit(0).alias("condition"),
        )
    )
    return _impute_volumes(
        observed.unionByName(missing, allowMissingColumns=True), readings, stations
    )


def _impute_volumes(
    hours: DataFrame, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Predict missing volumes with the volume model, corrected by its residuals near the outage.

    Stations on the same road are correlated, so one correction uses the other stations in the same
    hour. The second uses the station's own surrounding days to capture seasonality and drift.
    """
    with bounded_tasks(readings), scratch_folder(
        hours.sparkSession, "outages"
    ) as scratch_dir:
        enriched = with_holidays(hours, readings).join(
            stations.select("station_id", "road"), "station_id", "left"
        )
        hours = materialize(
            enriched.withColumn("day", clock.day_number("hour")), scratch_dir
        )
        scored = VolumeModel.train(
            drop_null_rows(hours, "volume"), f"{scratch_dir}/model"
        ).score_hours(hours)
        scored = scored.withColumn(
            "surprise", clip_residual(to_log(F.col("volume")) - F.col("expected"))
        )
        corrected = (
            F.col("expected") + F.col("road_correction") + F.col("own_correction")
        )
        estimates = (
            scored.filter(F.col("volume").isNull())
            .join(_station_corrections(scored), ["station_id", "day"])
            .join(_road_corrections(scored), ["road", "hour"], "left")
            .fillna({"road_correction": 0.0})
            .select(
                "station_id",
                clock.hour_start("hour").alias("hour_start"),
                from_log(corrected).alias("estimated_volume"),
            )
        )
        return materialize(estimates)


def _road_corrections(scored: DataFrame) -> DataFrame:
    mean = _shrunk_mean(F.sum("surprise"), F.count("surprise"), _ROAD_PRIOR_WEIGHT)
    return (
        drop_null_rows(scored, "road")
        .groupBy("road", "hour")
        .agg(mean.alias("road_correction"))
    )


def _station_corrections(scored: DataFrame) -> DataFrame:
    window = (
        Window.partitionBy("station_id")
        .orderBy("day")
        .rangeBetween(-NEARBY_DAYS, NEARBY_DAYS)
    )
    mean = _shrunk_mean(
        F.sum("total").over(window), F.sum("seen").over(window), _STATION_PRIOR_WEIGHT
    )
    return (
        scored.groupBy("station_id", "day")
        .agg(F.sum("surprise").alias("total"), F.count("surprise").alias("seen"))
        .select("station_id", "day", mean.alias("own_correction"))
    )


def _shrunk_mean(total: Column, count: Column, prior_weight: int) -> Column:
    return F.coalesce(total, F.lit(0.0)) / (count + prior_weight)


def outage_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute every station-hour lost to a fault or outage during a counting campaign."""
    readings = read_table(spark, data_dir, "readings")
    return impute_outage_hours(readings, read_table(spark, data_dir, "stations"))
