"""Shared fixtures: one local Spark session for all tests."""

from __future__ import annotations

import pytest

from oracle import data_dir, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")
