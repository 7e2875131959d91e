"""Tests that the extract is an unbiased, reproducible sample of complete threads and the users they reference."""

import pytest
from pyspark.sql import functions as F

from askmill.plans.duckdb_sql import THREAD_SIZES
from askmill.plans.extract import write_extract
from askmill.registry import JOBS
from askmill.sources.site import Site
from tests.awkward_site import generate_edge_case_site
from tests.support import assert_rows, connect_duckdb, collect_rows, write_site


def collect_question_ids(site):
    return {row.id for row in site.posts.filter(F.col("post_type_id") == 1).collect()}


def test_samples_ten_percent_of_questions_with_exact_thread_sizes(spark, site_folder):
    rows = collect_rows(JOBS["sample_site_extract"](spark, site_folder))
    threads = connect_duckdb(site_folder).sql(THREAD_SIZES).fetchall()
    assert (
        len(rows)
        == len(set(rows))
        == pytest.approx(0.1 * len(threads), abs=1.5 * len(threads) ** 0.5)
    )
    assert set(rows) <= set(threads)


def test_extract_includes_all_rows_related_to_sampled_questions(
    spark, awkward_folder, as_if_huge, tmp_path
):
    site = Site(spark, awkward_folder)
    extract = write_extract(site, str(tmp_path / "extract"), share=0.3, seed=4)
    sampled_ids = collect_question_ids(extract)
    source_rows = {name: df.collect() for name, df in site.main_tables().items()}

    posts = [
        row
        for row in source_rows["posts"]
        if (row.parent_id if row.post_type_id == 2 else row.id) in sampled_ids
    ]
    post_ids = {row.id for row in posts}
    comments = [row for row in source_rows["post_comments"] if row.post_id in post_ids]
    votes = [row for row in source_rows["votes"] if row.post_id in post_ids]
    referenced_user_ids = {row.owner_user_id for row in posts} | {
        row.user_id for row in comments + votes
    }
    users = [row for row in source_rows["site_users"] if row.id in referenced_user_ids]
    badges = [
        row
        for row in source_rows["badges"]
        if row.user_id in {user.id for user in users}
    ]
    for actual_df, expected in zip(
        extract.main_tables().values(), [posts, users, comments, badges, votes]
    ):
        assert expected
        assert_rows(actual_df, map(tuple, expected))


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_folder, tmp_path):
    reversed_folder = write_site(
        tmp_path / "reversed", {"posts": generate_edge_case_site()["posts"][::-1]}
    )

    def sample_ids(folder, seed, output_name):
        return collect_question_ids(
            write_extract(
                Site(spark, folder), str(tmp_path / output_name), share=0.5, seed=seed
            )
        )

    assert (
        sample_ids(awkward_folder, 1, "a")
        == sample_ids(reversed_folder, 1, "b")
        != sample_ids(reversed_folder, 2, "c")
    )
