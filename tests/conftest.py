"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tillhouse import Lakehouse, build_session, load_config
from tillhouse.session import SMALL_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a shared local SparkSession. A non-UTC time zone exposes time zone dependence."""
    settings = {
        **SMALL_DATA_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets `sf0.001`, `sf0.01` and `sf0.1`."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def config():
    return load_config()


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    """Return an empty lakehouse in a directory whose name requires URI escaping."""
    return Lakehouse(spark, str(tmp_path / "lake é+1"))
