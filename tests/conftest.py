"""Shared Spark session and data directory fixtures."""

import os
import time
from pathlib import Path

import pytest
from holdfast.session import build_session
from tests.builders import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with task retries and a non-UTC time zone; neither may affect results."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset with about 6,000 customers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the sample dataset with about 600 customers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def data(tmp_path):
    """Create an empty data directory for synthetic tables."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
