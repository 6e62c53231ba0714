"""Refresh the report averages incrementally by month, without rescanning earlier history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions.measures import mean_of_totals
from kerbcount.operators.averages import rollup_totals
from kerbcount.plans.history.reports import report_totals
from kerbcount.sources.storage import materialize, scratch_folder, work_folder
from kerbcount.sources.tables import read_table
from kerbcount.sources.versioned import AppendTable


def refresh_totals(uploads: DataFrame, path: str) -> DataFrame:
    """Incrementally refresh the totals stored at `path` and return all monthly snapshots.

    Each upload month's sums and counts are merged with the previous snapshot and stored as a
    separate version, such as 202503, which makes refreshes idempotent. The latest stored month is
    recomputed, as it may have been incomplete; earlier uploads are filtered out at the scan.
    """
    table = AppendTable(uploads.sparkSession, path)
    versions = table.versions()
    if versions:
        watermark = F.lit(date(*divmod(versions[-1], 100), 1)).cast("timestamp_ntz")
        uploads = uploads.filter(F.col("uploaded_ts") >= watermark)
    uploads = uploads.withColumn("upload_month", F.trunc("uploaded_ts", "month"))
    months = sorted(
        month for (month,) in uploads.select("upload_month").distinct().collect()
    )

    with scratch_folder(uploads.sparkSession, "increments") as scratch:
        increments = materialize(report_totals(uploads, "upload_month"), scratch)
        for month in months:
            _refresh_month(
                table, increments.filter(F.col("upload_month") == month), month
            )

    snapshots = table.read() if versions or months else increments.limit(0)
    return snapshots.withColumn("avg_volume", mean_of_totals("total_volume", "records"))


def _refresh_month(table: AppendTable, increment: DataFrame, month: date) -> None:
    version = month.year * 100 + month.month
    if prior_versions := table.versions(before=version):
        increment = increment.unionByName(
            table.read_versions(prior_versions[-1:]).drop("version")
        )
    totals = rollup_totals(
        increment, F.lit(month).alias("upload_month"), "report", "label"
    )
    table.write(totals, version)


def incremental_report_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored hourly and weather averages once per upload month."""
    uploads = read_table(spark, data_dir, "history_lines")
    return refresh_totals(uploads, output or work_folder(spark, "report_totals"))
