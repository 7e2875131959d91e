"""Tests for the five core reports against hand-computed results."""

from dataclasses import replace

import pytest

from askmill.functions.periods import Periods
from askmill.plans import adhoc, core
from askmill.plans.checked import CORE_REPORTS, validate_reports
from tests.support import assert_rows, collect_rows, table

QUOTED_TITLE = 'Why "x", not y?'

# Synthetic site data with ties, nulls, orphaned foreign keys and dates on period boundaries.
POSTS = [
    (10, 1, "2018-12-31T23:59:59.997", 1, 100, QUOTED_TITLE, 2),
    (11, 1, "2019-01-01", 1, 50, "Second", 7),
    (12, 1, "2020-02-29T12:00", 2, 150, "Third", 1),
    (13, 2, "2020-06-01T08:00", 4, 999, None, 1),
    (14, 1, "2021-03-01T08:00", None, 500, "Ownerless", 1),
    (15, 1, "2022-01-01", 3, None, "", 0),
    (16, 1, None, 99, 5, "Undated", 0),
]
USERS = [
    (1, "Ada", 100, "Quito, EC"),
    (2, "Bo", 50, None),
    (3, "NA", 1, "Oslo"),
    (4, "Di", 7, "Lima"),
]
COMMENTS = [(10, 3), (10, 2), (11, 5), (12, None), (13, 9), (14, 8), (77, 4)]
BADGES = [
    ("Teacher", "2019-01-01"),
    ("Teacher", "2019-05-01"),
    ("Editor", "2019-06-01"),
    ("Student", "2019-12-31"),
    ("Student", "2020-01-01"),
    ("Critic", "2020-08-01"),
    (None, "2021-02-01"),
    (None, "2021-03-01"),
    ("Scholar", "2021-04-01"),
    ("Editor", None),
]
VOTES = [
    (10, 3, "2018-12-31"),
    (10, 4, "2019-01-01"),
    (10, 12, "2021-12-31"),
    (10, 3, "2022-01-01"),
    (10, 3, "2023-01-01"),
    (10, 2, "2020-01-01"),
    (11, 3, "2020-01-01"),
    (12, 3, "2022-06-01"),
    (13, 3, "2020-07-01"),
    (14, 3, "2021-04-01"),
    (14, 3, None),
    (15, 3, "2021-01-01"),
    (77, 3, "2020-01-01"),
]


@pytest.fixture(scope="module")
def tables(spark):
    events = {"post_comments": COMMENTS, "badges": BADGES, "votes": VOTES}
    rows_by_table = {
        name: [(row_id, *row) for row_id, row in enumerate(rows)]
        for name, rows in events.items()
    }
    rows_by_table |= {"posts": POSTS, "site_users": USERS}
    return {name: table(spark, name, rows) for name, rows in rows_by_table.items()}


def register_views(tables):
    for name, df in tables.items():
        df.createOrReplaceTempView(f"core_{name}")
    return {name: f"core_{name}" for name in tables}


def test_posts_per_year_sorts_null_year_first(tables):
    expected = [
        (None, 1),
        ("2018", 1),
        ("2019", 1),
        ("2020", 2),
        ("2021", 1),
        ("2022", 1),
    ]
    assert collect_rows(core.posts_per_year(tables["posts"])) == expected


def test_years_are_zero_padded_to_four_digits(spark):
    assert collect_rows(
        core.posts_per_year(table(spark, "posts", [(1, 1, "0987-06-05")]))
    ) == [("0987", 1)]


def test_top_users_breaks_ties_by_id_and_ranks_null_sums_last(tables):
    report = core.top_users_by_views(tables["site_users"], tables["posts"])
    assert collect_rows(report) == [(1, "Ada", 150), (2, "Bo", 150), (3, "NA", None)]


def test_top_users_respects_question_type_and_limit(tables):
    users = tables["site_users"]
    posts = tables["posts"]
    assert collect_rows(core.top_users_by_views(users, posts, question_type=2)) == [
        (4, "Di", 999)
    ]
    assert collect_rows(core.top_users_by_views(users, posts, limit=1)) == [
        (1, "Ada", 150)
    ]


def test_top_users_keeps_duplicate_users_and_drops_null_join_keys(spark, tables):
    users = table(spark, "site_users", [(1, "Ada"), (1, None), (None, "Nobody")])
    assert collect_rows(core.top_users_by_views(users, tables["posts"])) == [
        (1, None, 150),
        (1, "Ada", 150),
    ]


def test_top_badge_breaks_ties_by_name_and_counts_null_names(tables):
    expected = [
        ("2019", "Teacher", 0.5),
        ("2020", "Critic", 0.5),
        ("2021", None, 2 / 3),
    ]
    assert_rows(core.top_badge_per_year(tables["badges"]), expected, ordered=True)


def test_top_questions_uses_stored_comment_count(tables):
    comments = tables["post_comments"]
    posts = tables["posts"]
    users = tables["site_users"]
    assert collect_rows(
        core.top_questions_by_comment_score(comments, posts, users)
    ) == [
        (QUOTED_TITLE, 2, 100, 5, "Ada", 100, "Quito, EC"),
        ("Second", 7, 50, 5, "Ada", 100, "Quito, EC"),
        ("Third", 1, 150, None, "Bo", 50, None),
    ]


def test_top_questions_applies_limit_after_dropping_unmatched_authors(spark, tables):
    comments = table(
        spark, "post_comments", [(1, 16, 90), (2, 14, 80), (3, 11, 1), (4, 10, 1)]
    )
    report = core.top_questions_by_comment_score(
        comments, tables["posts"], tables["site_users"], limit=1
    )
    assert collect_rows(report.select("title")) == [(QUOTED_TITLE,)]


def test_top_posts_assigns_later_and_null_vote_dates_to_before_period(tables):
    assert collect_rows(
        core.top_posts_by_period_votes(tables["posts"], tables["votes"])
    ) == [
        (QUOTED_TITLE, "2018-12-31", 10, 2, 2, 1, 5),
        ("Ownerless", "2021-03-01", 14, 1, 1, 0, 2),
        ("Second", "2019-01-01", 11, 0, 1, 0, 1),
    ]


def test_top_posts_respects_vote_types_periods_and_limit(tables):
    periods = Periods(during=(2022,), after=(2023,))
    report = core.top_posts_by_period_votes(
        tables["posts"], tables["votes"], vote_types=[2, 3], periods=periods, limit=1
    )
    assert collect_rows(report) == [(QUOTED_TITLE, "2018-12-31", 10, 2, 1, 1, 4)]


def test_dataframe_and_sql_reports_match_with_duplicate_ids(spark, tables):
    tables_with_duplicates = {
        **tables,
        "posts": table(
            spark,
            "posts",
            [*POSTS, (10, 1, None, 2, 7, "Again", None), (None, 1, None, 1, 3)],
        ),
        "site_users": table(
            spark, "site_users", [*USERS, (1, None, 5), (None, "Nobody")]
        ),
    }
    validation = validate_reports(spark, register_views(tables_with_duplicates))
    assert validation.mismatched == []
    assert collect_rows(
        validation.rows.filter("report = 'top_users_by_views'").drop("report")
    ) == [
        (1, "Bo", 157.0, True),
        (2, None, 153.0, True),
        (3, "Ada", 153.0, True),
        (4, "NA", None, True),
    ]


@pytest.mark.parametrize(
    "right, wrong",
    [
        ("NULLS FIRST", "NULLS LAST"),
        ("count(*)", "count(title)"),
        ("count(*)", "int(count(*))"),
        ("total_number", "total"),
    ],
)
def test_validation_reports_order_value_type_or_name_mismatch(
    spark, tables, caplog, right, wrong
):
    broken_report = replace(
        CORE_REPORTS[0], sql=CORE_REPORTS[0].sql.replace(right, wrong)
    )
    validation = validate_reports(spark, register_views(tables), [broken_report])
    assert validation.mismatched == ["posts_per_year"]
    assert {row.forms_agree for row in validation.rows.collect()} == {False}
    assert "posts_per_year" in caplog.text


def test_adhoc_sql_supports_export_names_and_strftime(spark, tables):
    adhoc.register_strftime(spark)
    query = """
        SELECT STRFTIME('%d.%m.%Y %H:%M:%S', Posts.CreationDate), DisplayName
        FROM Posts JOIN Users ON Users.Id = OwnerUserId WHERE Posts.Id = :post
    """
    result = adhoc.run_sql(spark, query, adhoc.with_export_names(tables), {"post": 10})
    assert collect_rows(result) == [("31.12.2018 23:59:59", "Ada")]
