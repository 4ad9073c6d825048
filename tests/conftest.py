from __future__ import annotations

import os
from pathlib import Path

import pytest

from mastwatch.session import build_session
from mastwatch.sources.warehouse import Warehouse
from tests.support import connect_duckdb, setting


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Thousands of tiny stages run faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(_get_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def tables() -> str:
    return str(_get_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """Path to a copy of the tables with nulls, duplicate rows and duplicate keys."""
    if not (data_dir := _get_data_dir("odd")).exists():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return str(data_dir)


@pytest.fixture(scope="session")
def duck(tables):
    with connect_duckdb(tables) as connection:
        yield connection


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: with broadcast joins enabled, and disabled to force shuffle joins."""
    threshold = "10m" if request.param == "broadcast" else "-1"
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        yield
