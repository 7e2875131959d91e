"""Tests for user-supplied SQL and reports over raw tables."""

import pytest
from pyspark.errors import PySparkException

from askmill.plans import raw
from askmill.plans.adhoc import register_strftime, run_sql
from askmill.plans.sql_check import check_sql
from tests.support import collect_rows, table

POSTS_PER_YEAR_SQL = "SELECT string(year(creation_date)) AS year, count(*) AS total_number FROM posts GROUP BY ALL"


@pytest.mark.parametrize(
    "text, outcome",
    [
        (f"{POSTS_PER_YEAR_SQL} ORDER BY year;", (3, "equal", 0, None)),
        (f"{POSTS_PER_YEAR_SQL} ORDER BY year DESC", (3, "order", 2, 1)),
        (f"{POSTS_PER_YEAR_SQL} ORDER BY year LIMIT 2", (2, "rows", 1, 3)),
        (
            f"{POSTS_PER_YEAR_SQL} UNION ALL SELECT '2020', 1 ORDER BY year",
            (4, "rows", 2, 3),
        ),
        (POSTS_PER_YEAR_SQL.replace("string", "int"), (3, "columns", None, None)),
    ],
    ids=["equal", "reversed", "short", "repeated row", "other type"],
)
def test_check_sql_reports_type_and_position_of_first_mismatch(spark, text, outcome):
    posts = table(
        spark, "posts", [(year, 1, f"{year}-01-01") for year in (2019, 2020, 2021)]
    )
    assert collect_rows(check_sql(text, "posts_per_year", {"posts": posts})) == [
        (3, *outcome)
    ]


def test_table_names_are_scoped_to_the_query(spark):
    query = "WITH own AS (SELECT max(id) AS top FROM posts) SELECT top, '{braces}', :extra FROM own -- note"
    assert collect_rows(
        run_sql(spark, query, {"posts": spark.range(3)}, {"extra": 7})
    ) == [(2, "{braces}", 7)]
    assert not spark.catalog.tableExists("posts")


def test_strftime_rejects_unknown_format_codes(spark):
    register_strftime(spark)
    with pytest.raises(PySparkException, match="Unknown strftime code in %Y-%W"):
        spark.sql("SELECT strftime('%Y-%W', TIMESTAMP_NTZ '2020-01-01')").collect()


def test_raw_reports_accept_and_return_export_column_names(spark):
    post = ("x", "A", "2018-02-03T04:05:06.7", 1)
    posts = table(
        spark, "Body STRING, Title STRING, CreationDate STRING, Id INT", [post]
    )
    days = ["2020-01-01", "2022-12-31 23:59:59", "31/12/2019"]
    votes = table(
        spark,
        "PostId STRING, VoteTypeId DOUBLE, CreationDate STRING",
        [("1.0", 3.0, day) for day in days],
    )
    report = raw.top_posts_by_period_votes(posts, votes)
    assert (
        report.columns
        == "Title Date PostId BeforeCOVIDVotes DuringCOVIDVotes AfterCOVIDVotes Votes".split()
    )
    assert collect_rows(report) == [("A", "2018-02-03", 1, 1, 1, 1, 3)]
