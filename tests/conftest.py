"""Shared fixtures: one local Spark session per test run and the data folders.

The folder holding sf0.001, sf0.01, sf0.1 (and odd) comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cinerank.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        app_name="cinerank-tests", master="local[4]", shuffle_partitions=4,
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
                    "spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
