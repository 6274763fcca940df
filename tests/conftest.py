"""Shared fixtures: one local Spark session and DuckDB views over the input tables.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from ledgerline.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
