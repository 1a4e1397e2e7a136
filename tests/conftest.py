"""Shared pytest fixtures, including the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from ringledger.session import build_session
from ringledger.storage.table import Table
from ringledger.storage.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import SimulatedJobFailure, write_tables

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of tables with realistic sample data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of edge-case tables with nulls, duplicates, ties and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Simulate a killed job by failing a table's next commit after its files are written."""
    original_publish = Table._publish
    paths_to_fail = set()

    def publish_or_fail(table, *args):
        if table.path in paths_to_fail:
            paths_to_fail.remove(table.path)
            raise SimulatedJobFailure(table.path)
        original_publish(table, *args)

    monkeypatch.setattr(Table, "_publish", publish_or_fail)
    return lambda table: paths_to_fail.add(table.path)
