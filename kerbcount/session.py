"""SparkSession setup for the CLI, and per-job config overrides that work in any session."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbcount.sources.storage import is_local

# Streaming state grows with the sensor network, so it is kept on disk rather than on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A count record takes a few bytes in a file or shuffle, but about 100 in each sort or hash table.
# Spark's default partition sizes would give one task many millions of rows, using gigabytes.
_ROWS_PER_TASK = 500_000
_PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def get_session(app_name: str) -> SparkSession:
    """Get or create a session, preserving the master and config passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.ui.showConsoleProgress", "false"
    )
    # Capturing the Python call site of every column slows down planning in each micro-batch.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    spark = builder.getOrCreate()
    defaults = dict(ROCKSDB_STATE_CONF)
    if is_local(spark):
        # One machine cannot commit Spark's default of 200 state partitions within a trigger.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        spark.sparkContext.setLogLevel("ERROR")
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def query_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Queries started in the block keep their own copy."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Limit task size within the block by scaling the partition count with the input size.

    Runs a count on each input, which is cheap for Parquet. Existing settings that produce smaller
    partitions are preserved.
    """
    spark = inputs[0].sparkSession
    settings = {
        key: min(spark.conf.get(key, max_size), max_size, key=_parse_byte_size)
        for key, max_size in _PARTITION_SIZE_CONF.items()
    }
    min_partitions = math.ceil(sum(df.count() for df in inputs) / _ROWS_PER_TASK)
    if min_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.shuffle.partitions"] = str(min_partitions)
    with query_settings(spark, settings):
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
