"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from askmill.plans.adhoc import run_sql
from askmill.plans.checked import CORE_REPORTS
from askmill.plans.core_sql import TOP_QUESTIONS_BY_COMMENT_SCORE
from askmill.registry import JOBS, JOBS_BY_PACKAGE
from askmill.session import session_settings
from tests.support import LARGE_DATA_SETTINGS, plan_of

# These jobs broadcast one row per range partition or calendar day, regardless of table size.
BOUNDED_BROADCASTS = {
    "view_concentration",
    "reputation_at_posting",
    "posting_around_badges",
    "first_answer_times",
    "late_vote_audit",
}


@pytest.fixture
def planned(spark, samples):
    """Yield a function that returns a job's plan with auto-broadcast disabled to simulate large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda job: plan_of(JOBS[job](spark, str(samples / "sf0.001")))


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("job", [*JOBS_BY_PACKAGE["plans"], *JOBS_BY_PACKAGE["audits"]])
def test_reports_avoid_cross_joins_python_udfs_and_forced_broadcasts(planned, job):
    plan = planned(job)
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
    assert "Broadcast" not in plan or job in BOUNDED_BROADCASTS


@pytest.mark.parametrize("report", CORE_REPORTS, ids=lambda report: report.name)
def test_core_report_scans_each_table_once(planned, report):
    assert count_plan_nodes(planned(report.name), "Scan parquet") == len(report.tables)


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("top_users_by_views", 2),
        ("top_questions_by_comment_score", 4),
        ("top_posts_by_period_votes", 2),
    ],
)
def test_top_k_report_shuffles_only_for_joins_and_avoids_global_sort(
    planned, job, shuffles
):
    plan = planned(job)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert count_plan_nodes(plan, "Exchange") == shuffles


def test_scans_use_predicate_pushdown_and_column_pruning(planned):
    views_plan = planned("top_users_by_views")
    votes_plan = planned("top_posts_by_period_votes")
    assert "EqualTo(post_type_id,1)" in views_plan
    assert (
        "ReadSchema: struct<post_type_id:bigint,owner_user_id:bigint,view_count:bigint>"
        in views_plan
    )
    assert "ReadSchema: struct<id:bigint,display_name:string>" in views_plan
    assert (
        "In(vote_type_id, [12,3,4])" in votes_plan
        and "Not(EqualTo(title,))" in votes_plan
    )


@pytest.mark.parametrize(
    "job",
    [
        "top_questions_by_comment_score",
        "top_users_by_views_per_year",
        "top_tags_per_year",
        "top_questions_per_tag",
        "top_comments_per_post",
    ],
)
def test_window_group_limit_applies_before_shuffle(planned, job):
    assert re.search(r"row_number\(\), \d+, Partial", planned(job))


def test_aqe_splits_skewed_owner_partition_in_sql_report(spark):
    ids = spark.range(30_000)
    question_exprs = [
        "1 post_type_id",
        "md5(string(id)) title",
        "id comment_count",
        "id view_count",
    ]
    tables = {
        "posts": ids.selectExpr(
            "id", "if(id % 2 = 0, 0, id) owner_user_id", *question_exprs
        ),
        "post_comments": ids.selectExpr("id post_id", "id score"),
        "site_users": ids.selectExpr(
            "id", "id display_name", "id reputation", "id location"
        ),
    }
    settings = {
        **LARGE_DATA_SETTINGS,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, settings):
        report = run_sql(
            spark,
            TOP_QUESTIONS_BY_COMMENT_SCORE,
            tables,
            {name: name for name in tables},
        )
        assert len(report.collect()) == 10
        assert "skew=true" in plan_of(report)
