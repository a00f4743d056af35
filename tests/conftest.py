from __future__ import annotations

import pytest

from tests.awkward_shop import write_edge_case_shop
from tillhouse.scratch import scratch_scope
from tillhouse.session import build_session
from tillhouse.sources.layer import Layer


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to catch arithmetic that applies the session time zone to naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("empty"), size=0)
