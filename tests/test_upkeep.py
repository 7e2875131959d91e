"""Incremental loads produce the same tables regardless of batching, replays and interruptions."""

import os
import re

import pytest
from pyspark.sql import functions as F

from askmill.sources.site import Site
from askmill.sources.store import Store
from askmill.upkeep import duckdb_sql, posts, users, view_totals, votes_by_year
from askmill.workspace import make_unique_name
from tests.support import assert_matches_sql, assert_rows, plan_of, collect_rows, table


@pytest.fixture
def site(spark, awkward_folder):
    return Site(spark, awkward_folder)


@pytest.fixture
def target(tmp_path):
    """Return a relative path with special characters that file I/O and the catalog must resolve identically."""
    return os.path.relpath(tmp_path / "it's 100% here")


@pytest.fixture
def stopped(monkeypatch):
    """Run a step and interrupt it after all its writes, just before it publishes them."""

    def failing_publish(store):
        raise KeyboardInterrupt

    def run_interrupted(step, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Store, "publish", failing_publish)
            step(*args)

    return run_interrupted


@pytest.fixture
def appended_plans(monkeypatch):
    """Capture the query plan of each DataFrame appended to the votes table."""
    plans = []
    original_append = votes_by_year.append_to_table

    def capture_plan_and_append(df, table_name):
        plans.append(plan_of(df))
        original_append(df, table_name)

    monkeypatch.setattr(votes_by_year, "append_to_table", capture_plan_and_append)
    return plans


def make_votes(spark, ids):
    return table(spark, "votes", [(vote_id, 9, 2, "2020-05-01") for vote_id in ids])


def filter_by_export_year(df, first_year, last_year):
    return df.filter(F.year("exported_at").between(first_year, last_year))


def read_last_written_files(spark, target, stored_table):
    return spark.read.parquet(
        f"{target}/{stored_table.name}/v{Store(spark, target).version}_*"
    )


def test_overlapping_batches_store_each_vote_once(spark, site, target):
    table_name = make_unique_name("votes")
    bucket = F.pmod(F.hash("id"), F.lit(3))
    for batch_df in (
        site.votes.filter(bucket < 2),
        site.votes.filter(bucket > 0),
        site.votes,
    ):
        votes_by_year.insert_new_votes(batch_df, table_name, target)
    assert_rows(spark.table(table_name).drop("year"), set(collect_rows(site.votes)))
    assert [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ] == ["year"]


def test_insert_leaves_other_year_partitions_untouched(spark, target, tmp_path):
    table_name = make_unique_name("votes")
    first_batch = [(1, 9, 2, "2019-05-01"), (2, 9, 2, "2020-05-01"), (3, 9, 2, None)]
    votes_by_year.insert_new_votes(
        table(spark, "votes", first_batch), table_name, target
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    votes_by_year.insert_new_votes(
        table(spark, "votes", [*first_batch, (4, 9, 2, "2020-06-01")]),
        table_name,
        target,
    )
    files_after = set(tmp_path.rglob("*.parquet"))
    assert files_before < files_after and {
        path.parent.name for path in files_after - files_before
    } == {"year=2020"}


@pytest.mark.parametrize(
    "left_in", ["year=2020", "_temporary/0/task_1_0001_m_000000/year=2020"]
)
def test_votes_written_by_interrupted_run_are_not_duplicated(spark, target, left_in):
    table_name = make_unique_name("votes")
    votes = table(
        spark,
        "votes",
        [(1, 9, 2, "2019-05-01"), (2, 9, 2, "2020-05-01"), (3, 9, 2, "2020-06-01")],
    )
    votes_by_year.insert_new_votes(votes.filter("id = 1"), table_name, target)
    # Simulate a killed run's leftovers: an unregistered partition or a finished task's temporary output.
    votes.filter("id = 2").write.parquet(f"{target}/{left_in}")
    votes_by_year.insert_new_votes(votes, table_name, target)
    assert_rows(spark.table(table_name).select("id"), [(1,), (2,), (3,)])


def test_deduplication_and_existing_id_check_share_one_sort(
    spark, target, appended_plans, as_if_huge
):
    table_name = make_unique_name("votes")
    for ids in ([1, 2, 2], [2, 3, 3]):
        votes_by_year.insert_new_votes(make_votes(spark, ids), table_name, target)
    operators = re.findall(r"^\(\d+\) (\w+)", appended_plans[-1], re.MULTILINE)
    # The existing ids also need a shuffle and a sort, and the final shuffle repartitions by year.
    assert [
        operators.count(operator) for operator in ("HashAggregate", "Sort", "Exchange")
    ] == [0, 2, 3]
    assert_rows(spark.table(table_name).select("id"), [(1,), (2,), (3,)])


def test_partition_count_scales_with_incoming_and_existing_votes(
    spark, target, appended_plans, monkeypatch
):
    monkeypatch.setattr(votes_by_year, "VOTES_PER_TASK", 10)
    table_name = make_unique_name("votes")
    for ids in (range(200), range(190, 240)):
        votes_by_year.insert_new_votes(make_votes(spark, ids), table_name, target)
    partition_counts = [
        set(re.findall(r"hashpartitioning\(id#\w+, (\d+)\)", plan))
        for plan in appended_plans
    ]
    assert partition_counts == [{"20"}, {"25"}]
    assert_rows(spark.table(table_name).select("id"), zip(range(240)))


@pytest.mark.parametrize("repeated", [7, None])
def test_skewed_vote_id_is_deduplicated_before_shuffle(
    spark, target, appended_plans, monkeypatch, repeated
):
    monkeypatch.setattr(votes_by_year, "MOST_COPIES", 50)
    table_name = make_unique_name("votes")
    ids = [*range(400), *[repeated] * 100]
    votes_by_year.insert_new_votes(make_votes(spark, ids), table_name, target)
    assert "partial_first" in appended_plans[0]
    assert_rows(spark.table(table_name).select("id"), zip(set(ids)))


def test_empty_batches_nulls_and_conflicting_duplicates_leave_one_row_per_id(
    spark, target
):
    table_name = make_unique_name("votes")
    votes_by_year.insert_new_votes(table(spark, "votes", []), table_name, target)
    assert spark.table(table_name).isEmpty()
    originals = [
        (1, None, None, None),
        (2, 9, 2, "2019-05-01"),
        (None, 9, 2, "2020-05-01"),
    ]
    duplicates = [originals[0], (2, 8, 3, "2021-05-01"), (None, 8, 3, None)]
    votes_by_year.insert_new_votes(
        table(spark, "votes", originals + duplicates).coalesce(1), table_name, target
    )
    assert_rows(
        spark.table(table_name).drop("year"),
        collect_rows(table(spark, "votes", originals)),
    )


def test_updates_can_be_merged_out_of_order_and_after_interruption(
    spark, site, target, stopped
):
    posts.initialize_posts(site.posts, target)
    stopped(posts.merge_post_updates, site.post_updates, target)
    assert_rows(
        posts.read_current_posts(spark, target).drop("exported_at"),
        collect_rows(site.posts),
    )

    for year_range in [(2021, 2021), (2022, 2023), (1900, 2020), (1900, 2023)]:
        posts.initialize_posts(site.posts, target)
        posts.merge_post_updates(
            filter_by_export_year(site.post_updates, *year_range), target
        )
    assert read_last_written_files(spark, target, posts.POST_VERSIONS).isEmpty()
    assert_matches_sql(
        posts.read_current_posts(spark, target),
        duckdb_sql.MERGE_POST_UPDATES,
        site.folder,
    )


def test_incremental_totals_match_full_recompute(spark, site, target, stopped):
    view_totals.initialize_view_totals(site.posts, target)
    stopped(view_totals.apply_post_updates, site.post_updates, target)
    for year_range in [(1900, 2018), (2022, 2023), (2019, 2021), (1900, 2023)]:
        view_totals.apply_post_updates(
            filter_by_export_year(site.post_updates, *year_range), target
        )
    assert read_last_written_files(spark, target, view_totals.TOTALS).isEmpty()
    totals = view_totals.view_totals(spark, target)
    assert_matches_sql(totals, duckdb_sql.REFRESH_USER_VIEW_TOTALS, site.folder)


def test_refresh_writes_only_owners_with_changed_totals(spark, target):
    view_totals.initialize_view_totals(
        table(spark, "posts", [(n, 1, None, 10 * n, 5) for n in (1, 2, 3)]), target
    )
    base_update = {"post_type_id": 1, "view_count": 5, "exported_at": "2023-05-01"}
    owner_change = {"id": 1, "owner_user_id": 40}
    title_change = {"id": 2, "owner_user_id": 20, "title": "New"}
    updates = table(
        spark, "post_updates", [base_update | owner_change, base_update | title_change]
    )
    view_totals.apply_post_updates(updates, target)
    assert_rows(
        read_last_written_files(spark, target, view_totals.TOTALS).select(
            "owner_user_id"
        ),
        [(10,), (40,)],
    )
    assert_rows(
        view_totals.view_totals(spark, target),
        [(20, 1, 5, 5), (30, 1, 5, 5), (40, 1, 5, None)],
    )


def test_incremental_user_history_matches_full_rebuild(spark, site, target, stopped):
    for last_year in (2018, 2019, 2022):
        users.merge_user_exports(
            filter_by_export_year(site.user_snapshots, 1900, last_year), target
        )
    stopped(users.merge_user_exports, site.user_snapshots, target)
    users.merge_user_exports(
        filter_by_export_year(site.user_snapshots, 2023, 2023), target
    )
    version = Store(spark, target).version
    users.merge_user_exports(site.user_snapshots, target)
    assert Store(spark, target).version == version
    assert_matches_sql(
        users.user_history(spark, target), duckdb_sql.USER_HISTORY, site.folder
    )


def test_export_older_than_history_is_rejected(site, target):
    users.merge_user_exports(
        filter_by_export_year(site.user_snapshots, 2020, 2020), target
    )
    with pytest.raises(ValueError, match="older"):
        users.merge_user_exports(site.user_snapshots, target)
