"""The keyed archive: one volume per station, timestamp and weather, upserted from uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions.text import with_pushdown_barrier
from kerbcount.operators.archive import select_volume_readings, drop_null_rows
from kerbcount.operators.history import type_history
from kerbcount.session import bounded_tasks
from kerbcount.sources.storage import materialize, scratch_folder, work_folder
from kerbcount.sources.tables import read_table
from kerbcount.sources.versioned import KeyedTable

KEY = ["station_id", "date_time", "weather"]

# Identifies a row's source upload; the value is null for rows from the initial load.
_UPLOAD_TYPE = "struct<uploaded_ts: timestamp_ntz, line_id: bigint>"


class Archive:
    """The archive table and its quarantined upload lines, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/table", KEY)

    def exists(self) -> bool:
        """Return whether the archive has been created."""
        return self.table.last_version() is not None

    def create(self, readings: DataFrame) -> None:
        """Create the archive from typed readings, keeping the maximum volume for duplicate keys."""
        valid_readings = drop_null_rows(
            select_volume_readings(readings).withColumnRenamed(
                "weather_main", "weather"
            ),
            *KEY,
        )
        deduplicated = valid_readings.groupBy(*KEY).agg(F.max("volume").alias("volume"))
        metadata_cols = {
            "upload": F.lit(None).cast(_UPLOAD_TYPE),
            "outcome": F.lit("kept"),
        }
        with bounded_tasks(readings):
            self.table.write(deduplicated.withColumns(metadata_cols), version=0)

    def merge(self, uploads: DataFrame) -> None:
        """Upsert history lines, keeping the latest upload per key and writing only affected keys.

        Each row records its source upload, so merging the same or older lines changes no rows.
        """
        existing = self.table.read().select(
            *KEY, F.struct("volume", "upload").alias("stored")
        )
        version = self.table.last_version() + 1
        is_newer = F.col("stored.upload").isNull() | (
            F.col("upload") > F.col("stored.upload")
        )
        outcome = (
            F.when(F.col("stored").isNull(), "inserted")
            .when(F.col("stored.volume") == F.col("volume"), "unchanged")
            .otherwise("updated")
        )
        with scratch_folder(uploads.sparkSession, "uploads") as scratch:
            parsed = materialize(_parse_uploads(uploads), scratch)
            _write_quarantine(parsed, f"{self.folder}/quarantine/merge={version}")
            changes = (
                _latest_uploads(parsed).join(existing, KEY, "left").filter(is_newer)
            )
            with bounded_tasks(parsed, self.table.revisions()):
                self.table.write(
                    changes.withColumn("outcome", outcome).drop("stored"), version
                )

    def read(self) -> DataFrame:
        """Return every key with its `volume` and the `outcome` of the last merge that wrote it."""
        return self.table.read().drop("upload")


def _parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each line's key and volume, keeping the raw text only for lines with an `error`."""
    station_error = F.when(F.col("station_id").isNull(), "The upload names no station")
    timestamp_error = F.when(
        F.col("observed_ts").isNull(), "date_time is not a real date and time"
    )
    error = with_pushdown_barrier(F.coalesce("error", station_error, timestamp_error))
    return (
        type_history(uploads)
        .withColumn("error", error)
        .select(
            *[
                "line_id",
                "file_id",
                "uploaded_ts",
                "station_id",
                "observed_ts",
                "weather_main",
            ],
            "traffic_volume",
            "error",
            F.when(F.col("error").isNotNull(), F.col("value")).alias("value"),
        )
    )


def _write_quarantine(parsed: DataFrame, path: str) -> None:
    rejected = parsed.filter(F.col("error").isNotNull())
    columns = [
        "line_id",
        "file_id",
        "station_id",
        "value",
        F.col("error").alias("reason"),
    ]
    rejected.select(*columns).write.mode("overwrite").parquet(path)


def _latest_uploads(parsed: DataFrame) -> DataFrame:
    valid_rows = parsed.filter(F.col("error").isNull()).select(
        "station_id",
        F.col("observed_ts").alias("date_time"),
        F.col("weather_main").alias("weather"),
        "traffic_volume",
        F.struct("uploaded_ts", "line_id").alias("upload"),
    )
    return valid_rows.groupBy(*KEY).agg(
        F.max_by("traffic_volume", "upload").alias("volume"),
        F.max("upload").alias("upload"),
    )


def archive_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new, duplicate and revised uploads into the archive, creating it on the first run."""
    archive = Archive(spark, output or work_folder(spark, "archive"))
    if not archive.exists():
        archive.create(read_table(spark, data_dir, "readings"))
    archive.merge(read_table(spark, data_dir, "history_lines"))
    return archive.read()
