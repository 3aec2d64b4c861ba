"""Shared fixtures for the Spark session and data directories."""

import os
from pathlib import Path

import pytest

from campusworks.session import TASK_ROWS_SETTING, build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """Provide a Spark session in a non-UTC time zone with DST, since results must be independent of the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.codegen.fallback": "false",
        "spark.driver.memory": "4g",
        # For thousands of tiny queries, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("campusworks-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def task_rows(spark):
    """Provide a setter for the per-task row limit, so small inputs can exercise the code paths for large inputs."""
    yield lambda max_rows: spark.conf.set(TASK_ROWS_SETTING, str(max_rows))
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture
def data_dir(tmp_path):
    """Return a temporary directory path for the test's input tables."""
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    """Return a temporary directory path for job output."""
    return str(tmp_path / "output")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs exercise partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
