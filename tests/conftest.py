"""Shared fixtures: one local session and the test data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str | None:
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else None


@pytest.fixture(scope="session")
def spark():
    from venturelens.session import build_session

    checkpoint = tempfile.mkdtemp(prefix="venturelens-test-")
    session = build_session("local[*]", app_name="venturelens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoint,
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
