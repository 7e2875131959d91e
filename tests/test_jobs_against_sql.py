"""Compare every job that has an exact result with its DuckDB reference query on three site datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from askmill.registry import JOBS
from askmill.session import session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    connect_duckdb,
    get_reference_sql,
)

EXPECTED_SQL = get_reference_sql()
ORDERED_JOBS = {
    "posts_per_year",
    "top_users_by_views",
    "top_badge_per_year",
    "top_questions_by_comment_score",
    "top_posts_by_period_votes",
    "user_view_ranking",
    "sql_query",
    "sort_by_key",
    "sort_by_keys",
    "top_k",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, samples, awkward_folder, empty_folder):
    """Yield a comparison future per job for one site. They run concurrently, since a small job leaves most cores idle."""
    folders = {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_folder,
        "empty": empty_folder,
    }
    folder = folders[request.param]

    def assert_job_matches_sql(name):
        assert_matches_sql(
            JOBS[name](spark, folder),
            EXPECTED_SQL[name],
            folder,
            ordered=name in ORDERED_JOBS,
        )

    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "awkward" else {}
    ):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(assert_job_matches_sql, name) for name in EXPECTED_SQL}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_reference_query_returns_rows_on_edge_case_site(awkward_folder):
    connection = connect_duckdb(awkward_folder)
    assert [
        name for name, sql in EXPECTED_SQL.items() if not connection.sql(sql).fetchall()
    ] == []
