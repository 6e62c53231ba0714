"""Load, convert and audit raw history lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import text
from kerbcount.operators import history
from kerbcount.operators.feed import to_wire
from kerbcount.session import query_settings
from kerbcount.sources.storage import materialize, work_folder
from kerbcount.sources.tables import read_table
from kerbcount.sources.text_files import write_lines

log = logging.getLogger(__name__)

# Concurrent writers let each task keep one file open per `verdict` partition, avoiding a sort.
# Static overwrite mode replaces both partitions of the previous load.
_UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def load_history(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite the `lines` table under `output` in one pass and return the loaded rows.

    The `verdict=loaded` partition holds the typed rows, and `verdict=quarantine` holds the rejected
    lines with their `reason`.
    """
    is_rejected = F.col("error").isNotNull()
    loaded_cols = ["line_id", "station_id", *history.FIELDS, "observed_ts"]
    validated = history.type_history(lines).select(
        *loaded_cols,
        "file_id",
        F.when(is_rejected, F.col("value")).alias("value"),
        F.col("error").alias("reason"),
        F.when(is_rejected, "quarantine").otherwise("loaded").alias("verdict"),
    )
    with query_settings(lines.sparkSession, _UNSORTED_WRITE_CONF):
        validated.write.mode("overwrite").partitionBy("verdict").parquet(
            f"{output}/lines"
        )
    stored = lines.sparkSession.read.schema(validated.schema).parquet(f"{output}/lines")
    return stored.filter(F.col("verdict") == "loaded").select(*loaded_cols)


def export_wire_lines(lines: DataFrame, output: str) -> int:
    """Export history lines in the feed's wire format and return the number of records written."""
    return _write_wire(to_wire(history.parse_history(lines)), output)


def _write_wire(wire_lines: DataFrame, output: str) -> int:
    record_count = write_lines(wire_lines.select("value"), output)
    log.info("Wrote %d records to %s", record_count, output)
    return record_count


def audit_files(lines: DataFrame) -> DataFrame:
    """Count the lines each history consumer accepts per file, as they all drop lines silently."""
    is_header = history.is_header()
    volume = history.field("traffic_volume")
    in_replay = ~is_header & text.to_int(volume, padded=True).isNotNull()
    in_weather_report = ~is_header & text.to_int(volume).isNotNull()
    has_hour = text.hour_label(history.field("date_time")).isNotNull()
    file_counts = (
        history.split_fields(lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(is_header).alias("headers"),
            F.count_if(in_weather_report & has_hour).alias("hour_lines"),
            F.count_if(in_weather_report).alias("weather_lines"),
            F.count_if(in_replay).alias("replay_lines"),
        )
    )
    unusable_count = F.col("total_lines") - F.col("headers") - F.col("replay_lines")
    return file_counts.withColumn("unusable_lines", unusable_count)


def history_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load history into a typed table and quarantine invalid lines."""
    lines = read_table(spark, data_dir, "history_lines")
    return load_history(lines, output or work_folder(spark, "history"))


def history_wire_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export history as text files in the feed's three-field wire format."""
    lines = read_table(spark, data_dir, "history_lines")
    wire_lines = to_wire(history.parse_history(lines)).select(
        "line_id", "station_id", "value"
    )
    wire_lines = materialize(wire_lines)
    _write_wire(wire_lines, output or work_folder(spark, "wire_lines"))
    return wire_lines.withColumnRenamed("value", "wire")


def history_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that the reports and the replay accept or drop in each uploaded file."""
    return audit_files(read_table(spark, data_dir, "history_lines"))
