"""Shared Spark session and extract fixtures."""

import os

import pytest

from lotledger.operators.groups import HOT_GROUP_ROWS_CONF
from lotledger.session import build_session, settings
from tests.extracts import generate_adversarial_tables, write_extract


def pytest_addoption(parser):
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="run every query on every kind of extract",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--exhaustive"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("exhaustive")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("exhaustive")]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_extract():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_extract():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_extract(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables(seed=5)
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(
    params=[1, 6, 100_000], ids=["all groups hot", "some groups hot", "no group hot"]
)
def any_hot_threshold(request, spark):
    with settings(spark, {HOT_GROUP_ROWS_CONF: request.param}):
        yield
