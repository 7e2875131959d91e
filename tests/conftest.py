"""Shared fixtures: a session-scoped SparkSession and the sample site folders."""

import os
import sys
from pathlib import Path

import pytest

from askmill.session import build_session, session_settings
from tests.awkward_site import generate_edge_case_site
from tests.support import LARGE_DATA_SETTINGS, write_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing one sample site per scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("awkward"), generate_edge_case_site())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward"])
def site_folder(request) -> str:
    """Provide the sample site with default settings, then the edge-case site with large-data settings."""
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.01")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_folder")
