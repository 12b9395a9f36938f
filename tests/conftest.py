"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tablemates.session import build_session, session_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.support import CLUSTER_SCALE, Tables


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive", action="store_true", help="run every job in every scenario"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("exhaustive", False):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("exhaustive")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("exhaustive")]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tablemates tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny queries, so startup cost matters more than peak throughput.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "3",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> Tables:
    return Tables(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def large(data_dir) -> Tables:
    return Tables(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    return Tables.write(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_scale(spark):
    with session_settings(spark, CLUSTER_SCALE):
        yield
