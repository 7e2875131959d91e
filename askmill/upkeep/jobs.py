"""Table maintenance jobs, each run over a folder of input tables.

Each job writes its table to ``target``, which defaults to a new folder. Rerunning with the same
target applies only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from askmill.sources.site import Site
from askmill.upkeep import posts, users, view_totals, votes_by_year
from askmill.workspace import make_unique_path, make_unique_name


def store_votes_by_year(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated votes to a catalog table partitioned by year and return a yearly summary."""
    target = target or make_unique_path(spark, "votes_by_year")
    votes = Site(spark, folder).votes
    table_name = make_unique_name("votes_by_year")
    votes_by_year.insert_new_votes(votes, table_name, target)
    return votes_by_year.summarise_votes(votes, spark.table(table_name))


def merge_post_updates(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Initialize the posts table, merge in later exports and return the current posts."""
    site = Site(spark, folder)
    target = target or make_unique_path(spark, "posts")
    posts.initialize_posts(site.posts, target)
    posts.merge_post_updates(site.post_updates, target)
    return posts.read_current_posts(spark, target)


def refresh_user_view_totals(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Initialize the view totals per author, then update them incrementally from later exports."""
    site = Site(spark, folder)
    target = target or make_unique_path(spark, "view_totals")
    view_totals.initialize_view_totals(site.posts, target)
    view_totals.apply_post_updates(site.post_updates, target)
    return view_totals.view_totals(spark, target)


def user_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the user snapshots into an SCD Type 2 history table and return it."""
    target = target or make_unique_path(spark, "user_history")
    users.merge_user_exports(Site(spark, folder).user_snapshots, target)
    return users.user_history(spark, target)
