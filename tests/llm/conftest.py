"""Fixtures: an edge-case corpus with conflicting column names, and an empty corpus."""

import pytest

from askmill.session import session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).coalesce(3)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def sample_folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" not in request.fixturenames:
        yield
        return
    with session_settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield
