"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from offerloom.session import build_session, single_machine_settings
from tests import campaigns
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session(
        "local[*]", {**single_machine_settings(8), **checkpoint_conf}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory) -> str:
    return campaigns.write(
        tmp_path_factory.mktemp("worked"), campaigns.make_example_campaign()
    )


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return campaigns.write(
        tmp_path_factory.mktemp("messy"), campaigns.make_messy_campaign()
    )


@pytest.fixture(scope="module", params=["medium_data", "messy_data"])
def either_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def small_forests(spark):
    """Configure small, fast random forests for tests of job logic rather than model quality."""
    forest_conf = {
        "spark.offerloom.forest.num_trees": "8",
        "spark.offerloom.forest.max_depth": "3",
    }
    with settings(spark, forest_conf):
        yield
