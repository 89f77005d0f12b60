"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from cartlake.session import build_session
from cartlake.sources.lake import Lake
from tests.odd_feeds import generate_edge_case_feeds
from tests.support import settings, write_feeds


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose code that depends on the session time zone.
    session = build_session(
        "local[*]", {"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the shop's exports at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_edge_case_feeds(seed=1))


@pytest.fixture(params=["shop_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize over shop data with default query plans and edge-case data spread over many tasks."""
    if request.param == "odd_dir":
        request.getfixturevalue("many_tasks")
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def many_tasks(spark):
    """Simulate large-data query plans by disabling partition coalescing and automatic broadcast joins."""
    large_data_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_data_conf):
        yield
