"""Inner join recipes. Null join keys never match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators.ranking import filter_group_max
from askmill.plans import steps
from askmill.plans.badges import badge_share_per_year
from askmill.sources.site import Site


def join_same_key(spark: SparkSession, folder: str) -> DataFrame:
    """Join authors to their question view totals on a shared key, which appears once in the output."""
    site = Site(spark, folder)
    authors = site.users.join(steps.aggregate_author_totals(site.posts), "id")
    return authors.select("id", "display_name", "total_views")


def join_different_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Join questions to their owners on differently named keys, keeping both key columns."""
    site = Site(spark, folder)
    questions = steps.select_questions(site.posts)
    hot_keys = steps.find_hot_owner_keys(site.posts)
    joined = steps.with_owners(
        questions, site.users, "id", "display_name", hot=hot_keys
    )
    return joined.select(
        "post_id",
        "title",
        "owner_user_id",
        F.col("id").alias("user_id"),
        "display_name",
    )


def join_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Join questions to their total comment scores, dropping questions without comments."""
    return _join_questions_with_comment_totals(Site(spark, folder)).select(
        "post_id", "title", "comments_total_score"
    )


def join_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """Join questions to their comment totals by post ID, then to their owners by user ID."""
    site = Site(spark, folder)
    author_columns = ["display_name", "reputation", "location"]
    hot_keys = steps.find_hot_owner_keys(site.posts)
    joined = steps.with_owners(
        _join_questions_with_comment_totals(site),
        site.users,
        *author_columns,
        hot=hot_keys
    )
    return joined.select("post_id", "title", "comments_total_score", *author_columns)


def join_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each badge's yearly award count alongside the total for that year."""
    return badge_share_per_year(Site(spark, folder).badges).drop("share")


def group_max_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most awarded badges in each year, including ties."""
    return filter_group_max(
        steps.count_badges_per_year(Site(spark, folder).badges), ["year"], "awards"
    )


def _join_questions_with_comment_totals(site: Site) -> DataFrame:
    return steps.select_questions(site.posts).join(
        steps.aggregate_comment_totals(site.comments), "post_id"
    )
