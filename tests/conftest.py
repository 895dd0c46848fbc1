"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding the scales sf0.001, sf0.01, sf0.1 and the small
``odd`` copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from keelson.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, app_name="keelson-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def data_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)
