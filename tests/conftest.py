"""Shared fixtures: one local session, the test-data folder and a scratch folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from forecourt.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "forecourt-tests", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="forecourt-test-")
