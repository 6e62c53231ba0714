"""Daily, annual, year-over-year and network-wide traffic totals for planners."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import is_congested, mean_of_totals, ratio
from kerbcount.operators.archive import station_hours
from kerbcount.sources.storage import make_folder, work_folder
from kerbcount.sources.tables import read_table

# Roads are designed for the 30th busiest hour of the year.
DESIGN_HOUR_RANK = 30

# Use exactly 52 weeks so that year-over-year comparisons fall on the same weekday.
HOURS_IN_52_WEEKS = 52 * 7 * 24


def daily_totals(hourly_df: DataFrame) -> DataFrame:
    """Compute each station's daily total, peak hour (earliest on ties) and congested hours."""
    hour_of_day = clock.hour_of_day("hour")
    return hourly_df.groupBy(
        "station_id", clock.date_of("hour").alias("count_date")
    ).agg(
        F.count("*").alias("hours"),
        F.sum("volume").alias("total_volume"),
        F.max_by(hour_of_day, F.col("volume") * 24 - hour_of_day).alias("peak_hour"),
        F.max("volume").alias("peak_volume"),
        F.count_if(is_congested()).alias("congested_hours"),
    )


def replace_days(daily_df: DataFrame, path: str) -> DataFrame:
    """Overwrite only the `count_date` values present in `daily_df` and return the full table.

    The table is partitioned by month, and only the affected partitions are rewritten.
    """
    spark = daily_df.sparkSession
    daily_df = daily_df.withColumn("count_month", F.trunc("count_date", "month"))
    make_folder(spark, path)
    existing_df = spark.read.schema(daily_df.schema).parquet(path)
    if not existing_df.isEmpty():
        updated_dates = daily_df.select("count_month", "count_date").distinct()
        affected_df = existing_df.join(updated_dates, "count_month", "left_semi")
        daily_df = daily_df.unionByName(
            affected_df.join(updated_dates, "count_date", "left_anti")
        )

    writer = daily_df.hint("rebalance", "count_month").write.partitionBy("count_month")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return spark.read.schema(daily_df.schema).parquet(path).drop("count_month")


def annual_summary(hourly_df: DataFrame) -> DataFrame:
    """Compute average daily traffic and design-hour volume per station and year.

    The average is the mean of the seven day-of-week means over complete days, which avoids bias
    when weekends are overrepresented. All steps reuse the same partitioning by station and year.
    """
    year_keys = ["station_id", "count_year"]
    rank_window = Window.partitionBy(*year_keys).orderBy(F.desc("volume"))
    is_design_hour = F.row_number().over(rank_window) == DESIGN_HOUR_RANK
    is_complete_day = F.col("hours") == 24
    design_hour_volume = F.max("design_hour_volume").alias("design_hour_volume")
    daily_df = (
        hourly_df.withColumn("count_year", F.year(clock.date_of("hour")))
        .withColumn("design_hour_volume", F.when(is_design_hour, F.col("volume")))
        .groupBy(
            *year_keys, clock.weekday("hour").alias("weekday"), clock.day_number("hour")
        )
        .agg(
            F.count("*").alias("hours"),
            F.sum("volume").alias("total"),
            design_hour_volume,
        )
    )
    weekday_df = daily_df.groupBy(*year_keys, "weekday").agg(
        F.sum("hours").alias("hours"),
        F.count_if(is_complete_day).alias("complete_days"),
        F.avg(F.when(is_complete_day, F.col("total"))).alias("mean_total"),
        design_hour_volume,
    )
    return weekday_df.groupBy(*year_keys).agg(
        F.sum("hours").alias("hours"),
        F.sum("complete_days").alias("complete_days"),
        F.when(F.count("mean_total") == 7, F.avg("mean_total")).alias(
            "avg_daily_traffic"
        ),
        design_hour_volume,
    )


def yearly_growth(hourly_df: DataFrame) -> DataFrame:
    """Compute growth per station and month, using only hours that have data 52 weeks earlier."""
    # This ordering makes hours 52 weeks apart adjacent, so lag() can replace a self-join.
    yoy_window = Window.partitionBy("station_id").orderBy(
        F.pmod("hour", F.lit(HOURS_IN_52_WEEKS)), "hour"
    )
    matched_df = hourly_df.withColumn(
        "earlier", F.lag(F.struct("hour", "volume")).over(yoy_window)
    ).filter(F.col("hour") - F.col("earlier.hour") == HOURS_IN_52_WEEKS)
    monthly_df = matched_df.groupBy(
        "station_id", clock.month_of("hour").alias("count_month")
    ).agg(
        F.count("*").alias("pairs"),
        F.sum("volume").alias("volume"),
        F.sum("earlier.volume").alias("previous_volume"),
    )
    return monthly_df.withColumn(
        "ratio", ratio(F.col("volume"), F.col("previous_volume"))
    )


def roll_up_network(hourly_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up volume and congestion to road, district and network level, tagged by `grain`."""
    station_totals = hourly_df.groupBy("station_id").agg(
        F.count("*").alias("hours"),
        F.count_if(is_congested()).alias("congested_hours"),
        F.sum("volume").alias("total_volume"),
    )
    has_lanes = F.col("lanes") > 0
    lane_volume = F.sum(F.when(has_lanes, F.col("total_volume")))
    lane_hours = F.sum(F.when(has_lanes, F.col("lanes") * F.col("hours")))
    rollup_level = (F.grouping("district") + F.grouping("road")).cast("int")
    summary = (
        station_totals.join(stations, "station_id", "left")
        .rollup("district", "road")
        .agg(
            F.lit(["road", "district", "network"])[rollup_level].alias("grain"),
            F.count("*").alias("station_count"),
            F.sum("hours").alias("hours"),
            F.sum("congested_hours").alias("congested_hours"),
            mean_of_totals(F.sum("total_volume"), F.sum("hours")).alias("avg_volume"),
            ratio(lane_volume, lane_hours).alias("volume_per_lane"),
        )
    )
    return summary.select("grain", *summary.drop("grain").columns)


def daily_station_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each station's daily total, peak hour and congested hours."""
    daily_df = daily_totals(station_hours(read_table(spark, data_dir, "readings")))
    return replace_days(daily_df, output or work_folder(spark, "daily_totals"))


def annual_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's average daily traffic and design-hour volume per year."""
    return annual_summary(station_hours(read_table(spark, data_dir, "readings")))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly volume with the same weekdays and hours a year earlier."""
    return yearly_growth(station_hours(read_table(spark, data_dir, "readings")))


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume and congestion by road, by district and for the whole network."""
    hourly_df = station_hours(read_table(spark, data_dir, "readings"))
    return roll_up_network(hourly_df, read_table(spark, data_dir, "stations"))
