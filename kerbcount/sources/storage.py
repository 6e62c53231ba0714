"""Utilities for working folders on storage shared by all executors.

Intermediate tables are written under `spark.checkpoint.dir` so that they survive executor loss.
They are deleted when the Spark process exits, at the latest.
"""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, falling back to a temporary one in local mode only."""
    configured = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
        )
    return _local_folder().name


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="kerbcount-", ignore_cleanup_errors=True)


def persistent_folder(spark: SparkSession, name: str) -> str:
    """Return a path that is stable across sessions, for state that must survive a restart."""
    root = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
    if not root and is_local(spark):
        return f"{spark.conf.get('spark.sql.warehouse.dir')}/kerbcount/{name}"
    return f"{shared_folder(spark)}/kerbcount/{name}"


@functools.cache
def _session_folder(context: SparkContext, root: str) -> str:
    """Create a folder under `root` that Hadoop deletes on process exit."""
    folder = f"{root}/kerbcount/session-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(context, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for results needed after the caller returns."""
    return f"{shared_folder(spark)}/kerbcount/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary folder for intermediate data and delete it when the block exits.

    The folder is created under `parent`, which defaults to the shared folder.
    """
    folder = (
        f"{parent}/{label}-{uuid.uuid4().hex}" if parent else work_folder(spark, label)
    )
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        file_system, path = _get_fs_and_path(spark, folder)
        file_system.delete(path, True)


def store(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write `df` as a Parquet table and read it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Truncate the lineage of `df` by writing it to `folder` or the session's temporary folder.

    Unlike a checkpoint, the table has accurate size statistics, so Spark broadcasts it in a join
    only if it is actually small, and shuffles it otherwise.
    """
    spark = df.sparkSession
    folder = folder or _session_folder(spark.sparkContext, shared_folder(spark))
    return store(df, f"{folder}/{uuid.uuid4().hex}")


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates a `_SUCCESS` marker on completion."""
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return df.write.mode("overwrite").option(marker_option, "true")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker from `writer_with_success_marker`."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values of `column`, or an empty list if `folder` does not exist."""
    file_system, pattern = _get_fs_and_path(spark, f"{folder}/{column}=*")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(pattern)
    )
    # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return re.findall(rf"/{column}=([^/,]+)(?:,|}}$)", listing)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder so that its contents appear at `target` atomically."""
    file_system, path = _get_fs_and_path(spark, source)
    if not file_system.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, for clients unaware of Spark's defaults."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def _get_fs_and_path(spark: SparkSession | SparkContext, location: str):
    """Return the Hadoop FileSystem and Path, which support every URI scheme Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
