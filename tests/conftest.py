"""Shared fixtures for the Spark session and test data directories."""

import os
from functools import partial
from pathlib import Path

import pytest

from chattergauge.session import build_session
from tests.awkward_data import write_edge_case_dataset
from tests.worked import Scenario


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC to catch time-zone-dependent results."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return build_session("tests", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    """Return the path to a dataset large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that builds a `Scenario` from input table rows."""
    return partial(Scenario, spark, tmp_path)
