import os
from pathlib import Path

import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Simulate cluster scale: no automatic broadcast joins, and groups span Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    return session


@pytest.fixture(scope="package")
def large_dir() -> str:
    """Path to a sample dataset with enough labels to learn every language's toxic terms."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
