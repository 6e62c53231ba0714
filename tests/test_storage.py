"""Tests for shared storage directories and versioned tables."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from kerbcount.sources import storage, versioned
from kerbcount.sources.versioned import AppendTable, KeyedTable
from tests.support import rows


def make_fake_session(**settings):
    return SimpleNamespace(
        conf={name.replace("_", "."): v for name, v in settings.items()}
    )


def pairs(spark, *values):
    return spark.createDataFrame(list(values), "key int, value string")


def test_work_folder_uses_configured_checkpoint_dir():
    session = make_fake_session(
        spark_master="yarn", spark_checkpoint_dir="hdfs:///shared/"
    )
    assert storage.work_folder(session, "job").startswith(
        "hdfs:///shared/kerbcount/job-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_fake_session(spark_master=master))


def test_local_session_does_not_require_checkpoint_dir():
    assert Path(
        storage.shared_folder(make_fake_session(spark_master="local[2]"))
    ).is_dir()


def test_persistent_folder_defaults_to_warehouse_dir():
    session = make_fake_session(
        spark_master="local[2]", spark_sql_warehouse_dir="file:/warehouse"
    )
    assert (
        storage.persistent_folder(session, "monitor")
        == "file:/warehouse/kerbcount/monitor"
    )


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), storage.scratch_folder(
        spark, "test"
    ) as folder:
        assert storage.materialize(spark.range(3), folder).count() == 3
        raise ZeroDivisionError
    assert not storage.exists(spark, folder)


def test_intermediate_tables_are_removed_on_process_exit(tmp_path):
    script = f"""
from pyspark.sql import SparkSession
from kerbcount.sources.storage import materialize
settings = {{"spark.ui.enabled": "false", "spark.checkpoint.dir": "{tmp_path}"}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
assert "{tmp_path}" in materialize(spark.range(3)).inputFiles()[0]
"""
    (tmp_path / "not ours").touch()
    # Capturing output blocks until the JVM exits, because it inherits the stdout/stderr pipes.
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, capture_output=True
    )
    assert (tmp_path / "not ours").exists() and not any(
        (tmp_path / "kerbcount").iterdir()
    )


def test_read_checks_only_latest_version_for_completeness(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path))
    checked = []
    for version in range(4):
        table.write(spark.range(1), version)
    monkeypatch.setattr(
        versioned, "is_complete", lambda _, folder: not checked.append(folder)
    )
    assert (table.read().count(), checked) == (4, [f"{tmp_path}/version=3"])


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.write(pairs(spark, (1, "a")), 0)
    table.write(pairs(spark, (1, "b")), 1)
    table.write(pairs(spark, (1, "b")), 1)
    assert rows(table.read()) == [(1, "a"), (1, "b")]


def test_read_skips_incomplete_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.write(pairs(spark, (1, "a")), 0)
    (tmp_path / "version=1").mkdir()
    (tmp_path / "version=1" / "part-0.parquet").write_bytes(b"half a file")
    assert rows(table.read()) == [(1, "a")]


def test_upserts_are_idempotent_and_preserved_across_generations(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], versions_per_generation=2)
    batches = [[(None, "a"), (1, "a")], [(1, "b")], [(2, "c")], [(None, "d")], []]
    snapshots = [{}]
    for version, batch in enumerate(batches):
        for _ in range(2):
            table.write(pairs(spark, *batch), version)
        snapshots.append(snapshots[-1] | dict(batch))
        assert sorted(rows(table.read()), key=str) == sorted(
            snapshots[-1].items(), key=str
        )

    assert dict(rows(table.read(before=2))) == snapshots[2]
    assert all("generation=2" in file for file in table.read().inputFiles())


def test_read_missing_table_raises_file_not_found(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "missing"), ["key"])
    assert table.last_version() is None
    with pytest.raises(FileNotFoundError):
        table.read()
