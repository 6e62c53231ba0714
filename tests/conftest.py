import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import build_edge_case_tables
from tests.support import write_tables

# The runtime of small jobs is dominated by compilation and small-file I/O, not row processing.
SMALL_JOB_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose any dependence on the session time zone. Implicit cross
    # joins are disabled, so they fail even inside loops whose query plans tests cannot inspect.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(map=SMALL_JOB_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a sample dataset large enough to evaluate model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to small tables with ties, boundary values and malformed records."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
