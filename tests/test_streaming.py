"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import os
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from askmill.registry import JOBS
from askmill.session import session_settings
from askmill.sources.site import Site
from askmill.sources.store import Store
from askmill.streaming import (
    comment_leaders,
    daily_votes,
    duckdb_sql,
    exported_posts,
    top_badges,
)
from askmill.streaming.runner import STATE_SETTINGS
from tests.awkward_site import generate_edge_case_site
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    collect_rows,
    table,
)

STREAMED_TABLES = {
    "stream_top_badge_per_year": ["badges"],
    "stream_post_period_votes": ["votes"],
    "stream_comment_score_leaders": ["post_comments"],
    "stream_daily_votes": ["votes"],
    "stream_post_state": ["post_updates"],
    "stream_early_comments": ["posts", "post_comments"],
    "stream_comment_sessions": ["post_comments"],
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


@pytest.fixture
def deliver(inbox):
    def add_file(name, rows):
        folder = inbox / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        path = folder / f"{len(list(folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(name, rows), path)
        return path

    return add_file


@pytest.fixture
def catch_up(spark, inbox, target):
    return lambda job: JOBS[job](spark, str(inbox), str(target))


def drop_last_batch_commit(target):
    """Simulate a crash after the last batch writes its output but before its checkpoint commit."""
    commits_dir = target / "_progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def fail_before_publish(monkeypatch, run_stream):
    def failing_publish(store, batch_id):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Store, "publish", failing_publish)
        run_stream()


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_batches_and_restarts_do_not_change_result(
    awkward_folder, deliver, catch_up, target, monkeypatch, job
):
    rows_by_table = generate_edge_case_site()
    for name in {"posts", "site_users"} - set(STREAMED_TABLES[job]):
        deliver(name, rows_by_table[name])
    for name in STREAMED_TABLES[job]:
        random.Random(5).shuffle(rows_by_table[name])

    for batch_index in range(3):
        for name in STREAMED_TABLES[job]:
            deliver(name, rows_by_table[name][batch_index::3])
        if batch_index == 1:
            fail_before_publish(monkeypatch, lambda: catch_up(job))
        if batch_index == 2:
            drop_last_batch_commit(target)
        result = catch_up(job)

    if job == "stream_daily_votes":
        assert result.filter("late_votes NOT BETWEEN 0 AND votes").isEmpty()
        assert_matches_sql(
            result.drop("late_votes"), duckdb_sql.DAILY_VOTE_TOTALS, awkward_folder
        )
    else:
        assert_matches_sql(result, getattr(duckdb_sql, job.upper()), awkward_folder)


def test_day_is_finalized_once_and_late_votes_are_quarantined(
    spark, deliver, catch_up, target
):
    first_vote = (1, 9, 2, "2020-01-01")
    batches = [
        [first_vote, (2, 9, 2, "2020-01-31"), (3, 9, 2, None)],
        [(4, 9, 2, "2020-01-01"), (5, 9, None, "2020-02-01")],
        [first_vote, (6, 9, 2, "2020-01-01"), (7, 9, 2, "2020-01-02")],
    ]
    for batch in batches:
        deliver("votes", batch)
        result = catch_up("stream_daily_votes")
    store = Store(spark, str(target))
    assert collect_rows(store.read(daily_votes.CLOSED_DAYS)) == [
        (date(2020, 1, 1), 2, 2)
    ]
    assert_rows(
        store.read(daily_votes.REJECTED_VOTES).select("id", "reason"),
        [(3, "undated"), (6, "late")],
    )
    assert_rows(
        result,
        [
            (date(2020, 1, 1), 2, 3, 1),
            (date(2020, 1, 2), 2, 1, 0),
            (date(2020, 1, 31), 2, 1, 0),
            (date(2020, 2, 1), None, 1, 0),
        ],
    )


def test_daily_votes_scans_new_batch_twice_and_replayed_batch_once(
    spark, deliver, catch_up, target, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # Replace caching with a row counter so that every scan is counted.
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda df: df.mapInArrow(count_rows, df.schema)
    )
    votes = [(1, 9, 2, "2020-01-01"), (2, 9, 2, "2020-03-01"), (3, 9, 2, None)]
    expected = [(date(2020, 1, 1), 2, 1, 0), (date(2020, 3, 1), 2, 1, 0)]
    deliver("votes", votes)
    assert_rows(catch_up("stream_daily_votes"), expected)
    assert rows_read.value == 2 * len(votes)
    drop_last_batch_commit(target)
    assert_rows(catch_up("stream_daily_votes"), expected)
    assert rows_read.value == 3 * len(votes)


def test_batches_without_on_time_votes_leave_daily_state_unchanged(
    spark, deliver, catch_up, target
):
    undated = (1, None, None, None)
    late = (3, 9, None, "2020-01-01", 7, 50)
    without_id = (None, 9, None, "2020-01-01")
    for batch in [
        [],
        [undated, undated],
        [without_id, without_id, (2, 9, 2, "2020-03-01")],
        [late, late],
        [late],
    ]:
        deliver("votes", batch)
        result = catch_up("stream_daily_votes")
    store = Store(spark, str(target))
    assert_rows(store.read(daily_votes.CLOSED_DAYS), [(date(2020, 1, 1), None, 1)])
    assert_rows(store.read(daily_votes.OPEN_DAYS), [(date(2020, 3, 1), 2, 1)])
    assert_rows(
        store.read(daily_votes.REJECTED_VOTES).drop("reason"),
        collect_rows(table(spark, "votes", [undated, late])),
    )
    assert_rows(result, [(date(2020, 1, 1), None, 2, 1), (date(2020, 3, 1), 2, 1, 0)])


def test_late_comment_merges_two_sessions(deliver, catch_up):
    deliver(
        "post_comments",
        [(1, 9, 1, "2020-01-01 10:00", 7), (2, 9, None, "2020-01-01 11:00", 7)],
    )
    assert catch_up("stream_comment_sessions").count() == 2
    deliver("post_comments", [(3, 9, 4, "2020-01-01 10:30", 7)])
    merged_session = (7, datetime(2020, 1, 1, 10), datetime(2020, 1, 1, 11), 3, 5)
    assert collect_rows(catch_up("stream_comment_sessions")) == [merged_session]


def test_first_day_comments_join_posts_regardless_of_arrival_order(deliver, catch_up):
    timestamps = [
        "2019-12-31 23:59:59.9",
        "2020-01-01",
        "2020-01-01 23:59:59.9",
        "2020-01-02",
    ]
    for new_post_id, comment_post_id in [(1, 2), (2, 1)]:
        deliver("posts", [(new_post_id, 1, "2020-01-01", 7)])
        deliver(
            "post_comments",
            [
                (10 * comment_post_id + n, comment_post_id, 0, ts)
                for n, ts in enumerate(timestamps)
            ],
        )
        result = catch_up("stream_early_comments")
    assert_rows(
        result,
        [
            (11, 1, 7, 0, 0),
            (12, 1, 7, 0, 86_399),
            (21, 2, 7, 0, 0),
            (22, 2, 7, 0, 86_399),
        ],
    )


def test_unchanged_question_ranks_first_when_leader_score_drops(
    spark, deliver, inbox, target
):
    posts = table(
        spark, "posts", [(1, 1, None, 7, 0, "Falls"), (2, 1, None, 7, 0, "Stays")]
    )
    users = table(spark, "site_users", [(7, "Ada")])
    leaders = []
    for batch in [[(1, 1, 9), (2, 2, 5)], [(3, 1, -8)]]:
        deliver("post_comments", batch)
        comments = Site(spark, str(inbox)).stream("post_comments")
        comment_leaders.start(
            comments, posts, users, str(target), limit=1
        ).awaitTermination()
        leaders += collect_rows(comment_leaders.result(spark, str(target)))
    assert leaders == [(1, 1, "Falls", 9, "Ada"), (1, 2, "Stays", 5, "Ada")]


def test_running_stream_ingests_files_with_old_mtime_and_restores_settings(
    spark, deliver, inbox, target
):
    deliver("badges", [(1, "Early", "2020-01-01")])
    query = top_badges.start(
        Site(spark, str(inbox)).stream("badges"), str(target), every="1 second"
    )
    try:
        query.processAllAvailable()
        old_file = inbox / "aged.parquet"
        pq.write_table(
            make_arrow_table(
                "badges", [(2, "Late", "2020-01-01"), (3, "Late", "2020-01-01")]
            ),
            old_file,
        )
        os.utime(old_file, (10**9, 10**9))
        old_file.rename(inbox / "badges.parquet" / old_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(top_badges.result(spark, str(target)), [("2020", "Late", 2, 2 / 3)])
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_each_posts_file_is_loaded_exactly_once_across_restarts(
    spark, inbox, target, monkeypatch
):
    def run_stream():
        exported_posts.start(spark, str(inbox), str(target)).awaitTermination()

    # Synthetic files: one record has too few fields and another is truncated.
    header = "Id,PostTypeId,CreationDate,OwnerUserId,ViewCount,Title,CommentCount\n"
    inbox.mkdir()
    (inbox / "Users.csv").write_text("Id\n1\n")
    run_stream()
    (inbox / "Posts [1] 100%.csv").write_text(
        f'{header}1,1,2020-01-01,,,"a\nb",\n2,1\n'
    )
    fail_before_publish(monkeypatch, run_stream)
    run_stream()
    assert collect_rows(exported_posts.result(spark, str(target))) == [("2020", 1)]
    drop_last_batch_commit(target)
    (inbox / "Posts-2.csv").write_text(
        f'{header}1,1,2020-01-01,,,,\n3,1,junk,,,,\n4,1,,,,"cut'
    )
    run_stream()

    store = Store(spark, str(target))
    assert_rows(exported_posts.result(spark, str(target)), [("2020", 2), (None, 1)])
    assert_rows(
        store.read(exported_posts.LOADED_POSTS).select("id"), [(1,), (1,), (3,)]
    )
    assert collect_rows(
        store.read(exported_posts.SEEN_FILES).filter("NOT is_loaded")
    ) == [(f"file:{inbox}/Users.csv", False)]
    assert_rows(
        store.read(exported_posts.QUARANTINE).select("reason"),
        [("field_count",), ("bad_quoting",)],
    )
