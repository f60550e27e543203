"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tests.support import make_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="marquee-test-", dir="/tmp")
