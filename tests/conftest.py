"""Shared fixtures: one local SparkSession and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from orderlake.session import build_session

    scratch = tempfile.mkdtemp(prefix="orderlake-tests-")
    session = build_session(
        "orderlake-tests", master="local[4]", shuffle_partitions=4,
        extra_conf={"spark.checkpoint.dir": f"{scratch}/shared",
                    "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"
