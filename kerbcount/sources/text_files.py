"""Read and write the line-delimited UTF-8 files used for history uploads and feed exchange."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.sources.storage import scratch_folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob in parallel into a `value` column with one row per line.

    History files are not parsed as CSV because quotes are literal and headers can appear anywhere.
    """
    return spark.read.text(path)


def read_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files into the `history_lines` schema, using modification time as the upload time."""
    return read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(None).cast("long").alias("station_id"),
        clock.from_instant("_metadata.file_modification_time").alias("uploaded_ts"),
        "value",
    )


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write a single-column DataFrame as text files and return the number of lines written."""
    observation = Observation()
    lines.observe(observation, F.count("*").alias("lines")).write.mode(mode).text(path)
    return observation.get["lines"]


@contextmanager
def as_text_files(lines: DataFrame) -> Iterator[str]:
    """Stage the `value` column as temporary text files and yield their path for file-based jobs."""
    with scratch_folder(lines.sparkSession, "text") as folder:
        # Readers strip a byte order mark at the start of a file, so prepend a newline to keep it.
        prefix = F.when(F.col("value").startswith("\N{BOM}"), "\n").otherwise("")
        lines.select(F.concat(prefix, "value")).write.text(f"{folder}/lines")
        yield f"{folder}/lines"
