"""Hand-computed boundary cases for the report logic, independent of any reference SQL."""

from datetime import date

import pytest

from askmill.registry import JOBS
from tests.support import assert_rows, write_site


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_site(tmp_path, tables))


def make_question(post_id, timestamp, **fields):
    return {"id": post_id, "post_type_id": 1, "creation_date": timestamp, **fields}


def make_answer(post_id, parent_id, timestamp):
    return {
        "id": post_id,
        "post_type_id": 2,
        "parent_id": parent_id,
        "creation_date": timestamp,
    }


def test_badge_windows_include_start_and_exclude_end(run):
    before = [
        "2020-03-01 11:59:59.999999",
        "2020-03-01 12:00",
        "2020-03-31 11:59:59.999999",
    ]
    after = [
        "2020-03-31 12:00",
        "2020-04-02",
        "2020-04-30 11:59:59.999999",
        "2020-04-30 12:00",
    ]
    posts = [(n, 3, timestamp, 7) for n, timestamp in enumerate(before + after)]
    posts += [(20, 1, "2020-03-30", 8), (21, 2, "2020-04-01", 8)]
    badge = (1, "Rise", "2020-03-31 12:00", 7)
    badges = [
        badge,
        badge,
        (2, None, "2020-03-31", 8),
        (3, "Undated", None, 7),
        (4, "Ownerless", "2020-03-31"),
    ]
    assert_rows(
        run("posting_around_badges", posts=posts, badges=badges),
        [("Rise", 1, 2, 3, 1), (None, 1, 1, 1, 0)],
    )


def test_late_vote_thresholds_start_at_8_and_31_days(run):
    vote_dates = [
        "2020-02-01",
        "2020-01-25",
        "2020-01-24 23:59",
        "2020-01-02",
        "2020-01-01",
        None,
    ]
    votes = [(n, 9, 2, vote_date) for n, vote_date in enumerate(vote_dates)]
    expected = [(date(2020, 1, 1), 4, 3, 1, 31), (date(2020, 2, 1), 1, 0, 0, 0)]
    assert_rows(run("late_vote_audit", votes=votes + votes[-2:]), expected)


def test_top_one_percent_author_count_rounds_up(run):
    views_by_year = {
        2020: [1] * 99 + [101],
        2021: [1] * 99 + [100, 101],
        2022: [0, None],
    }
    posts = [
        make_question(
            1000 * year + owner_id,
            f"{year}-12-31 23:59:59",
            owner_user_id=owner_id,
            view_count=count,
        )
        for year, counts in views_by_year.items()
        for owner_id, count in enumerate(counts)
    ]
    expected = [
        (2020, 100, 200, 101 / 200, 9_900 / 20_000),
        (2021, 101, 300, 201 / 300, 19_702 / 30_300),
    ]
    assert_rows(run("view_concentration", posts=posts), expected)


def test_answer_times_round_down_and_percentile_ranks_round_up(run):
    times = [
        "2020-05-01",
        "2020-05-01 23:59:59.999999",
        "2020-05-02",
        "2020-05-03",
        "2020-04-30 23:59:59.9",
    ]
    posts = [make_question(n, "2020-05-01") for n in range(5)] + [
        make_answer(10 + n, n, time) for n, time in enumerate(times)
    ]
    posts += [make_question(5, "2021-01-01"), make_answer(15, 5, None)]
    assert_rows(
        run("first_answer_times", posts=posts),
        [(2020, 5, 1, 2, 86_399, 172_800), (2021, 1, 1, 0, None, None)],
    )


def test_cube_distinguishes_null_values_from_subtotals(run):
    votes = [
        (1, 1, 2, "2018-12-31"),
        (2, 1, 2, "2019-01-01"),
        (3, 9, None, "2021-12-31"),
    ]
    votes += [(4, None, 2, "2022-01-01"), (5, 1, 2, "2023-01-01"), (6, 1, 2, None)]
    assert_rows(
        run("vote_type_cube", posts=[(1, 1)], votes=votes).filter(
            "rolled_up IN (3, 5, 6, 7)"
        ),
        [
            (3, "before", None, None, 3, 1),
            (3, "during", None, None, 2, 2),
            (3, "after", None, None, 1, 0),
            (5, None, 2, None, 5, 1),
            (5, None, None, None, 1, 1),
            (6, None, None, 1, 4, 1),
            (6, None, None, None, 2, 1),
            (7, None, None, None, 6, 2),
        ],
    )


def test_trend_fit_includes_empty_months_and_ends_in_2018(run):
    votes = [(2, "2018-10-31")] * 3 + [
        (2, "2018-12-31"),
        (2, "2019-01-01"),
        (3, "2018-12-01"),
        (3, "2019-01-01"),
    ]
    result = run(
        "vote_trend_baseline", votes=[(n, 9, *vote) for n, vote in enumerate(votes)]
    )
    assert_rows(
        result,
        [
            (2, date(2019 + n // 12, n % 12 + 1, 1), int(n == 0), -2 / 3 - n)
            for n in range(48)
        ],
    )


def test_bounty_answer_window_covers_start_day_and_next_six_days(run):
    times = ["2020-01-09 23:59:59", "2020-01-10", "2020-01-16 23:59:59", "2020-01-17"]
    posts = [
        make_question(1, None),
        make_question(2, None),
        *(make_answer(10 + n, 1, time) for n, time in enumerate(times)),
    ]
    bounty_vote = (1, 1, 8, "2020-01-10", 7, 50)
    votes = [bounty_vote, bounty_vote, (2, 2, 8, "2020-01-10", 7, 50)]
    votes += [(3, 10, 8, "2020-01-10", 7, 100), (4, 1, 9, "2020-01-10", 7, 50)]
    assert_rows(run("bounty_outcomes", posts=posts, votes=votes), [(50, 2, 1, 1.0)])


def test_question_leaves_backlog_once_and_never_before_creation(run):
    posts = [
        make_question(1, "2020-01-31 23:59:59", closed_date="2020-04-01"),
        make_answer(11, 1, "2020-05-01"),
    ]
    posts += [
        make_question(2, "2020-02-01"),
        make_answer(12, 2, "2019-12-01"),
        make_question(3, "2020-02-29"),
        make_answer(13, 3, None),
    ]
    monthly_counts = [(1, 0, 1), (2, 1, 2), (0, 0, 2), (0, 1, 1)]
    assert_rows(
        run("unanswered_backlog", posts=posts),
        [(date(2020, n + 1, 1), *row) for n, row in enumerate(monthly_counts)],
    )


def test_redelivery_impact_detects_unranked_column_changes_and_same_title_swaps(run):
    posts = [
        make_question(n, "2018-01-01", owner_user_id=7, title="Same") for n in (1, 2)
    ]
    comments = [(1, 1, 3), (1, 1, 3), (2, 2, 5)]
    votes = [
        (1, 1, 3, "2020-01-01"),
        (2, 1, 3, "2022-01-01"),
        (2, 1, 3, "2022-01-01"),
        (3, 2, 3, "2020-01-01"),
    ]
    assert_rows(
        run(
            "redelivery_impact",
            posts=posts,
            site_users=[(7,)],
            post_comments=comments,
            votes=votes,
        ),
        [
            ("top_questions_by_comment_score", 1, "Same", 6.0, "Same", 5.0, True, True),
            ("top_questions_by_comment_score", 2, "Same", 5.0, "Same", 3.0, True, True),
            ("top_posts_by_period_votes", 1, "Same", 1.0, "Same", 1.0, False, True),
            ("top_posts_by_period_votes", 2, "Same", 1.0, "Same", 1.0, False, False),
        ],
    )


def test_view_quantiles_preserve_bigint_precision(run):
    posts = [make_question(n, "2020-01-01", view_count=2**53 + 1) for n in range(3)]
    assert_rows(
        run("approx_view_quantiles", posts=posts), [(2020, 3, *[2**53 + 1] * 4)]
    )
