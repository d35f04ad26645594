"""Shared fixtures: one local SparkSession and the test-data folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from placestats.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4",
                                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="placestats-test-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch():
    """A fresh folder for files a test writes."""
    return Path(tempfile.mkdtemp(prefix="placestats-test-"))
