"""Versioned Parquet tables with idempotent writes.

Each version is written to its own folder and is committed once Spark adds the `_SUCCESS` marker.
Retrying a failed write overwrites the same folder, so no rows are lost or duplicated.
Versions are written in order, so only the latest folders can be incomplete.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbcount.sources.storage import (
    is_complete,
    writer_with_success_marker,
    partition_values,
    folder_size_bytes,
)

VERSIONS_PER_GENERATION = 64

# Narrow rows take about 20 times their on-disk size during a sort.
_STORED_BYTES_PER_TASK = 4 * 2**20


class AppendTable:
    """An append-only versioned table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, version: int) -> None:
        """Write `df` as the given version, overwriting any previous attempt."""
        writer_with_success_marker(df).parquet(self._folder(version))

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those below `before`."""
        all_versions = sorted(
            map(int, partition_values(self.spark, self.path, "version"))
        )
        candidates = [
            version for version in all_versions if before is None or version < before
        ]
        while candidates and not is_complete(self.spark, self._folder(candidates[-1])):
            candidates.pop()
        return candidates

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read a contiguous range of versions, including the `version` column."""
        if not versions:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
        latest = self.spark.read.option("basePath", self.path).parquet(
            self._folder(versions[-1])
        )
        if len(versions) == 1:
            return latest
        table = self.spark.read.schema(latest.schema).parquet(self.path)
        return table.filter(F.col("version").between(versions[0], versions[-1]))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_versions(self.versions()).drop("version")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


class KeyedTable:
    """A merge-on-read table with one row per key, where each version upserts rows.

    Writes store only changed rows, and reads keep the latest row per key. To limit read
    amplification, versions are grouped into generations that each start with a full snapshot. Only
    the latest generation is read, so a retention policy may expire all but the last two. If the
    key is empty, each version replaces the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        versions_per_generation: int = VERSIONS_PER_GENERATION,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.versions_per_generation = versions_per_generation

    def write(self, changes: DataFrame, version: int) -> None:
        """Upsert `changes` as the given version. Keys must be unique within `changes`."""
        generation = self._generation(version // self.versions_per_generation)
        current, versions = self._newest_generation(before=version)
        if self.key and versions and current.path != generation.path:
            delta = changes.withColumn("version", F.lit(version))
            changes = self._newest_rows(
                current.read_versions(versions).unionByName(delta), current
            )
        generation.write(changes, version)

    def last_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._newest_generation(before)[1], default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`."""
        generation, versions = self._newest_generation(before)
        df = generation.read_versions(versions)
        return (
            df.drop("version")
            if len(versions) == 1
            else self._newest_rows(df, generation)
        )

    def revisions(self) -> DataFrame:
        """Return all rows that `read` scans, including superseded ones, with their `version`."""
        generation, versions = self._newest_generation(before=None)
        return generation.read_versions(versions)

    def _newest_rows(self, df: DataFrame, generation: AppendTable) -> DataFrame:
        num_partitions = (
            folder_size_bytes(self.spark, generation.path) // _STORED_BYTES_PER_TASK
        )
        if num_partitions > self.spark.sparkContext.defaultParallelism:
            df = df.repartition(num_partitions, *self.key)
        dedup_window = Window.partitionBy(*self.key).orderBy(F.desc("version"))
        ranked = df.withColumn("age", F.row_number().over(dedup_window))
        return ranked.filter(F.col("age") == 1).drop("age", "version")

    def _newest_generation(self, before: int | None) -> tuple[AppendTable, list[int]]:
        generation_numbers = map(
            int, partition_values(self.spark, self.path, "generation")
        )
        for generation in map(
            self._generation, sorted(generation_numbers, reverse=True)
        ):
            if versions := generation.versions(before):
                return generation, versions if self.key else versions[-1:]
        return self._generation(0), []

    def _generation(self, number: int) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/generation={number}")
