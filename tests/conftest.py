"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cleanmart.checkpoints import BROADCAST_SETTING
from cleanmart.operators import graphs, skew
from cleanmart.session import build_session
from tests.helpers import session_settings
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data",
        action="append",
        help="a subfolder of TEST_DATA_DIR to run the queries on, or 'built' for the odd tables",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        default = getattr(metafunc.module, "DATA_FOLDERS", ["built"])
        folders = metafunc.config.getoption("--data") or default
        metafunc.parametrize("data_dir", folders, indirect=True)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Allow many stage retries: one test deliberately deletes shuffle output repeatedly.
            "spark.stage.maxConsecutiveAttempts": "100",
            # Far from UTC and with daylight saving, to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shared_data() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def data_dir(request: pytest.FixtureRequest) -> str:
    if request.param == "built":
        return request.getfixturevalue("odd_dir")
    return os.path.join(request.getfixturevalue("shared_data"), request.param)


@pytest.fixture(params=["small", "large"])
def scale(
    request: pytest.FixtureRequest, spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[str]:
    """Run a test with default thresholds, and with low ones that force large-data code paths."""
    if request.param == "small":
        yield request.param
        return
    monkeypatch.setattr(skew, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(skew, "TILE_ROWS", 8)
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 40)
    with session_settings(spark, {BROADCAST_SETTING: "-1"}):
        yield request.param
