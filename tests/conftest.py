from __future__ import annotations

import os
from pathlib import Path

import pytest

from chalkhouse import Kind, Landing, Warehouse, build_session
from chalkhouse.operators.joins import BROADCAST_LIMIT_SETTING
from chalkhouse.session import session_setting
from tests.helpers import get_query_plan, write_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the folder containing the sample landing folders sf0.001, sf0.01 and sf0.1."""
    return Path(
        os.environ.get("TEST_DATA_DIR")
        or pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the query plan of the latest warehouse write to each path, including the sort by partition columns."""
    plans, original_write = {}, Warehouse._write

    def capture_plan_and_write(self, df, path, partitions, *args, **kwargs):
        plans[path] = get_query_plan(
            df.sortWithinPartitions(*partitions) if partitions else df
        )
        original_write(self, df, path, partitions, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "_write", capture_plan_and_write)
    return plans


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a factory that creates a new landing folder from raw table rows."""

    def make_landing(kind: Kind = Kind.NEW_DAYS, **tables) -> Landing:
        return Landing(
            spark, write_landing(tmp_path_factory.mktemp("landing"), **tables), kind
        )

    return make_landing


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    with (
        session_setting(spark, BROADCAST_LIMIT_SETTING, "0"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
