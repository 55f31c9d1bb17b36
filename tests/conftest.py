"""Shared fixtures: a local SparkSession and the test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import tiny_data

# The tests run thousands of tiny jobs, so runtime is dominated by fixed overhead rather than data volume.
FAST_TEST_SPARK_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={base_dir}")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config(map=FAST_TEST_SPARK_CONF)
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of generated sample tables with 40,000 ratings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    """Directory of small hand-written tables covering edge cases."""
    return tiny_data.write(
        tmp_path_factory.mktemp("tiny"), **tiny_data.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every input table is empty."""
    return tiny_data.write(tmp_path_factory.mktemp("empty"))
