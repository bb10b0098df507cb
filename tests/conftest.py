"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import pytest

from grantline.session import local_session
from support import data_dir


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="grantline-tests")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
