"""Shared fixtures: a local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from partylake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    if session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None \
            and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="partylake-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def small(root) -> str:
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="session")
def odd(root) -> str:
    return os.path.join(root, "odd")
