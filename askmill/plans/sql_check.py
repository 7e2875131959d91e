"""Validate a custom SQL query against a report's columns, types, rows and row order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.operators.compare import verdict
from askmill.operators.reshape import union_tables
from askmill.plans import authors, core_sql
from askmill.plans.adhoc import run_sql
from askmill.plans.checked import CORE_REPORTS
from askmill.session import run_concurrently

# Maps each report name to its function and input table names.
REPORTS = {
    **{report.name: (report.operations, report.tables) for report in CORE_REPORTS},
    "user_view_ranking": (authors.user_view_ranking, ("site_users", "posts")),
}

# Compute each author's position as the sum of three counts to avoid a single-partition window over all authors.
_RANKING_BY_ID = """
WITH authors AS (
    SELECT id, display_name, questions, total_views, shiftright(id, 20) AS stretch
    FROM site_users JOIN (
        SELECT owner_user_id AS id, count(*) AS questions, sum(view_count) AS total_views
        FROM posts WHERE post_type_id = 1 GROUP BY ALL
    ) USING (id)
),
stretches AS (
    SELECT total_views, stretch, count(*) AS members,
           sum(count(*)) OVER (PARTITION BY total_views ORDER BY stretch) - count(*) AS tied_before
    FROM authors GROUP BY total_views, stretch
),
totals AS (
    SELECT total_views, sum(sum(members)) OVER (ORDER BY total_views DESC NULLS LAST) - sum(members) AS ahead
    FROM stretches GROUP BY total_views
)
SELECT ahead + tied_before + row_number() OVER (PARTITION BY a.total_views, a.stretch ORDER BY id) AS position,
       id, display_name, questions, a.total_views
FROM stretches AS s
JOIN totals AS t ON t.total_views <=> s.total_views
JOIN authors AS a ON a.total_views <=> s.total_views AND a.stretch = s.stretch
ORDER BY id
"""

_IS_DURING = "year(creation_date) BETWEEN 2019 AND 2021"

# One correct query and five with common mistakes, each paired with its reference report.
EXAMPLES = {
    "unchanged": (
        "top_questions_by_comment_score",
        core_sql.TOP_QUESTIONS_BY_COMMENT_SCORE,
    ),
    "dated_only": (
        "posts_per_year",
        core_sql.POSTS_PER_YEAR.replace(
            "GROUP BY", "WHERE creation_date IS NOT NULL GROUP BY"
        ),
    ),
    "all_posts": (
        "top_users_by_views",
        core_sql.TOP_USERS_BY_VIEWS.replace("WHERE post_type_id = 1", ""),
    ),
    "integer_year": (
        "top_badge_per_year",
        core_sql.TOP_BADGE_PER_YEAR.replace(
            "substring(CAST(date AS STRING), 1, 4)", "year(date)"
        ),
    ),
    "during_only": (
        "top_posts_by_period_votes",
        core_sql.TOP_POSTS_BY_PERIOD_VOTES.replace(
            "GROUP BY", f"AND {_IS_DURING} GROUP BY"
        ),
    ),
    "by_id": ("user_view_ranking", _RANKING_BY_ID),
}


def check_sql(query: str, report: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the query and the named report independently, and compare the results with ``compare.verdict``.

    The query can reference a table directly or as ``IDENTIFIER(:posts)``. Results may be of any size.
    """
    if report not in REPORTS:
        raise ValueError(
            f"There is no report {report}. Choose one of {', '.join(REPORTS)}."
        )
    report_fn, table_names = REPORTS[report]
    expected = report_fn(*(tables[name] for name in table_names))
    actual = run_sql(
        expected.sparkSession, query, tables, {name: name for name in tables}
    )
    return verdict(expected, actual).withColumnsRenamed(
        {"left_rows": "report_rows", "right_rows": "sql_rows"}
    )


def check_texts(
    tables: Mapping[str, DataFrame], checks: Mapping[str, tuple[str, str]] = EXAMPLES
) -> DataFrame:
    """Run ``check_sql`` on each (report, query) pair and return one row per ``check_name``."""

    def run_check(name: str) -> DataFrame:
        report, query = checks[name]
        return check_sql(query, report, tables).select(
            F.lit(name).alias("check_name"), "*"
        )

    return union_tables(
        run_concurrently(tables["posts"].sparkSession, run_check, list(checks))
    )
