"""The two history reports: average volume per hour of day, and per weather condition.

A report lists one average per label in byte order, then the highest and the lowest. It is published
as one text file of `label<TAB>text` lines. The scan and aggregation run in parallel; only the final
averages are shuffled to a single partition to be numbered and written.
"""

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.functions.measures import mean_of_totals
from kerbcount.functions.messages import EXTREME_FORMAT
from kerbcount.operators.averages import (
    average_by,
    find_extremes,
    rollup_totals,
    totals_by,
)
from kerbcount.operators.history import hour_volumes, report_volumes, weather_volumes
from kerbcount.sources.storage import materialize, scratch_folder, work_folder
from kerbcount.sources.tables import read_table
from kerbcount.sources.text_files import as_text_files, read_lines


@dataclass(frozen=True)
class Report:
    """A report's name, its grouping column, and the labels of its two summary lines."""

    name: str
    key: str
    highest_label: str
    lowest_label: str


HOURLY = Report("hourly", "hour_label", "PEAK_HOUR", "LOWEST_HOUR")
WEATHER = Report("weather", "weather", "HIGHEST_WEATHER", "LOWEST_WEATHER")
REPORTS = (HOURLY, WEATHER)


def averages_by_hour(lines: DataFrame) -> DataFrame:
    """Compute `records` and `avg_volume` per `hour_label` from raw history lines."""
    return average_by(hour_volumes(lines), HOURLY.key)


def averages_by_weather(lines: DataFrame) -> DataFrame:
    """Compute `records` and `avg_volume` per `weather` from raw history lines."""
    return average_by(weather_volumes(lines), WEATHER.key)


def report_totals(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `records` and `total_volume` per `report` and `label` in a single shared scan."""
    totals = totals_by(
        report_volumes(lines), *group_cols, *[report.key for report in REPORTS]
    )
    labels = [
        F.struct(F.lit(r.name).alias("report"), F.col(r.key).alias("label"))
        for r in REPORTS
    ]
    labelled = totals.select("*", F.inline(F.array(*labels))).filter(
        F.col("label").isNotNull()
    )
    return rollup_totals(labelled, *group_cols, "report", "label")


def extreme_rows(averages: DataFrame, report: Report) -> DataFrame:
    """Return the highest (`place` 1) and lowest (`place` 2) average, with their `label` and key."""
    extreme_structs = [
        F.struct(
            F.lit(sort_order).alias("place"),
            F.lit(label).alias("label"),
            F.col(extreme).alias(report.key),
            F.col(f"{extreme}_avg").alias("avg_volume"),
        )
        for sort_order, label, extreme in [
            (1, report.highest_label, "highest"),
            (2, report.lowest_label, "lowest"),
        ]
    ]
    return find_extremes(averages, report.key).select(
        F.inline(F.array(*extreme_structs))
    )


def report_rows(averages: DataFrame, report: Report) -> DataFrame:
    """Format averages as report rows with `position` (1-based), `label` and `text`."""
    details = averages.select(
        F.lit(0).alias("place"),
        F.col(report.key).alias("label"),
        F.col("avg_volume").cast("string").alias("text"),
    )
    summary = extreme_rows(averages, report).select(
        "place",
        "label",
        F.format_string(EXTREME_FORMAT, report.key, "avg_volume").alias("text"),
    )
    position = F.row_number().over(Window.orderBy("place", "label"))
    return details.unionByName(summary).select(
        position.alias("position"), "label", "text"
    )


def write_report(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write report rows as a single ordered text file in the folder `path`."""
    sorted_rows = rows.repartition(1).sortWithinPartitions("position")
    sorted_rows.select(F.concat_ws("\t", "label", "text")).write.mode(mode).text(path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file into `position` and `line` columns."""
    lines = F.posexplode(F.split("value", "\n")).alias("index", "line")
    numbered = (
        spark.read.text(path, wholetext=True).select(lines).filter(F.col("line") != "")
    )
    return numbered.select((F.col("index") + 1).alias("position"), "line")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a report file into `position`, `label` and `text` columns."""
    # A weather value may itself contain tabs. It is the label of a detail line (which ends in a
    # number), but part of the text of a summary line (which ends in a parenthesis).
    line = F.col("line")
    label = F.when(line.endswith(")"), F.substring_index(line, "\t", 1)).otherwise(
        F.regexp_replace(line, r"\t-?[0-9]+\z", "")
    )
    text = F.substr(line, F.length(label) + 2).alias("text")
    return read_report_lines(spark, path).select("position", label.alias("label"), text)


def publish_hourly_report(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Write the hourly report from history files. The output folder must not exist yet."""
    write_report(
        report_rows(averages_by_hour(read_lines(spark, input_path)), HOURLY),
        output_path,
    )


def publish_weather_report(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Write the weather report from history files. The output folder must not exist yet."""
    averages = averages_by_weather(read_lines(spark, input_path))
    write_report(report_rows(averages, WEATHER), output_path)


def refresh_reports(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Rebuild both reports from one scan and read them back as `report`, `position`, `line`.

    Overwrites the `hourly` and `weather` folders under `output_path`.
    """
    report_dfs = []
    with scratch_folder(spark, "reports") as scratch:
        totals = materialize(report_totals(read_lines(spark, input_path)), scratch)
        for report in REPORTS:
            averages = totals.filter(F.col("report") == report.name).select(
                F.col("label").alias(report.key),
                mean_of_totals("total_volume", "records").alias("avg_volume"),
            )
            folder = f"{output_path}/{report.name}"
            write_report(report_rows(averages, report), folder, mode="overwrite")
            lines = read_report_lines(spark, folder)
            report_dfs.append(lines.select(F.lit(report.name).alias("report"), "*"))
    return functools.reduce(DataFrame.unionByName, report_dfs)


def hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average volume per hour of day as typed rows."""
    return averages_by_hour(read_table(spark, data_dir, "history_lines"))


def weather_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average volume per weather condition as typed rows."""
    return averages_by_weather(read_table(spark, data_dir, "history_lines"))


def hour_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours of day with the highest and lowest average volume as typed rows."""
    return extreme_rows(hourly_average(spark, data_dir), HOURLY).drop("place")


def weather_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather conditions with the highest and lowest average volume as typed rows."""
    return extreme_rows(weather_average(spark, data_dir), WEATHER).drop("place")


def hourly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the average volume per hour of day, with the peak and the lowest hour."""
    output = output or work_folder(spark, "hourly_report")
    with as_text_files(read_table(spark, data_dir, "history_lines")) as input_path:
        publish_hourly_report(spark, input_path, output)
    return read_report(spark, output)


def weather_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the average volume per weather condition, with the highest and the lowest."""
    output = output or work_folder(spark, "weather_report")
    with as_text_files(read_table(spark, data_dir, "history_lines")) as input_path:
        publish_weather_report(spark, input_path, output)
    return read_report(spark, output)


def batch_reports_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild both report folders in one run, overwriting existing output."""
    with as_text_files(read_table(spark, data_dir, "history_lines")) as input_path:
        return refresh_reports(
            spark, input_path, output or work_folder(spark, "reports")
        )
