"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from askmill.registry import JOBS
from askmill.sketches import duckdb_sql
from askmill.sketches.active_users import active_users, store_monthly_summaries
from askmill.sketches.voted_posts import most_voted_posts, period_overlap
from tests.support import connect_duckdb, collect_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, samples):
    if request.param == "sample":
        return str(samples / "sf0.1")
    return request.getfixturevalue(f"{request.param}_folder")


def pair_estimated_with_exact(spark, job, sql, folder):
    estimated = collect_rows(JOBS[job](spark, folder))
    exact = connect_duckdb(folder).sql(sql).fetchall()
    return zip(sorted(estimated), sorted(exact), strict=True)


def test_active_users_are_within_five_percent(spark, folder):
    for estimated, exact in pair_estimated_with_exact(
        spark, "approx_active_users", duckdb_sql.EXACT_ACTIVE_USERS, folder
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_view_quantiles_are_within_rank_error_bound(spark, folder):
    pairs = pair_estimated_with_exact(
        spark, "approx_view_quantiles", duckdb_sql.SORTED_VIEWS_PER_YEAR, folder
    )
    for (year, num_questions, *estimates, max_views), (exact_year, views) in pairs:
        assert (year, num_questions, max_views) == (exact_year, len(views), views[-1])
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = bisect_left(views, estimate) + 1
            max_rank = bisect_right(views, estimate)
            tolerance = 0.001 * num_questions + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * num_questions
                <= max_rank + tolerance
            )


def test_most_voted_posts_includes_all_heavy_hitters_and_no_infrequent_posts(
    spark, folder
):
    reported = {
        row[:2]: row[2:]
        for row in collect_rows(JOBS["approx_most_voted_posts"](spark, folder))
    }
    for year, post_id, votes, year_votes in (
        connect_duckdb(folder).sql(duckdb_sql.EXACT_VOTES_PER_POST).fetchall()
    ):
        if (year, post_id) in reported:
            estimate, total = reported.pop((year, post_id))
            assert total == year_votes and votes >= 0.001 * total >= abs(
                estimate - votes
            )
        else:
            assert votes < 0.002 * year_votes
    assert not reported


def test_period_overlap_is_within_three_percent(spark, folder):
    pairs = pair_estimated_with_exact(
        spark, "approx_period_overlap", duckdb_sql.EXACT_PERIOD_OVERLAP, folder
    )
    for estimated, exact in pairs:
        assert estimated[:2] == exact[:2]
        assert estimated[2:5] == pytest.approx(exact[2:5], rel=0.03, abs=2)
        assert estimated[5] == pytest.approx(exact[5], abs=max(2, 0.03 * exact[4]))


def creation_date_in_year(year):
    return (
        F.make_date(year, F.lit(6), F.lit(1))
        .cast("timestamp_ntz")
        .alias("creation_date")
    )


def test_monthly_summaries_are_compact_and_queryable_without_source_data(
    spark, tmp_path
):
    row_id = F.col("id")
    comments = spark.range(900_000).select(
        (row_id % 500_000).alias("user_id"), creation_date_in_year(2019 + row_id % 3)
    )
    posts = comments.withColumnRenamed("user_id", "owner_user_id")
    store_monthly_summaries(posts, comments, str(tmp_path / "summaries"))
    summaries = spark.read.parquet(str(tmp_path / "summaries"))
    assert (
        summaries.count() == 3 and summaries.filter("length(users) > 40000").isEmpty()
    )
    [(_, _, actions, users)] = collect_rows(
        active_users(summaries).filter("grain = 'all'")
    )
    assert (actions, users) == (1_800_000, pytest.approx(500_000, rel=0.03))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    post_id = (
        F.when(row_id % 500 == 0, -1).when(row_id % 1002 == 1, -2).otherwise(row_id)
    )
    votes = spark.range(1_000_000).select(
        post_id.alias("post_id"), creation_date_in_year(F.lit(2020))
    )
    assert collect_rows(most_voted_posts(votes)) == [
        (2020, -1, pytest.approx(2000, abs=500), 1_000_000)
    ]


def test_estimates_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def make_votes(start_id, end_id, year):
        posts = spark.range(start_id, end_id).toDF("post_id")
        return posts.select(
            "*", F.lit(3).alias("vote_type_id"), creation_date_in_year(F.lit(year))
        )

    overlap = collect_rows(
        period_overlap(
            make_votes(0, 600_000, 2018).union(make_votes(400_000, 900_000, 2020))
        )
    )
    assert overlap[0][2:] == pytest.approx(
        (600_000, 500_000, 900_000, 200_000), rel=0.03
    )
    assert overlap[1][2:] == pytest.approx((600_000, 0, 600_000, 0), rel=0.03)
