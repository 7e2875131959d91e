"""Recipes for registering tables and querying them with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from askmill.plans import adhoc, core_sql
from askmill.sources.catalog import save_table
from askmill.sources.site import Site
from askmill.workspace import make_unique_path, make_unique_name

QUESTIONS_WITH_VOTE_TOTALS = """
SELECT question.title, totals.*
FROM (SELECT id, title FROM posts WHERE post_type_id = 1) AS question
JOIN (
    SELECT post_id, count(*) AS vote_types, sum(votes) AS votes
    FROM (SELECT post_id, vote_type_id, count(*) AS votes FROM votes GROUP BY ALL) AS per_type
    GROUP BY post_id
) AS totals ON totals.post_id = question.id
"""


def table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Save badges as a new catalog table and read it back by name."""
    return save_table(
        Site(spark, folder).badges,
        make_unique_name("badges"),
        make_unique_path(spark, "badges"),
    )


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Query named tables with SQL to find the top ten users by total question views."""
    site = Site(spark, folder)
    tables = {"posts": site.posts, "site_users": site.users}
    return adhoc.run_sql(
        spark, core_sql.TOP_USERS_BY_VIEWS, tables, {name: name for name in tables}
    )


def derived_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count votes and distinct vote types per voted question using nested, aliased subqueries."""
    site = Site(spark, folder)
    return adhoc.run_sql(
        spark, QUESTIONS_WITH_VOTE_TOTALS, {"posts": site.posts, "votes": site.votes}
    )
