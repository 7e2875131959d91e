"""Aggregation recipes. Null keys form their own group, and the sum of an all-null group is null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators.ranking import best_by
from askmill.plans import steps
from askmill.plans.badges import badge_share_per_year
from askmill.sources.site import Site


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count badges by a derived year key. Undated badges are grouped under a null year."""
    per_year = Site(spark, folder).badges.groupBy(F.year("date").alias("year"))
    return per_year.agg(F.count("*").alias("awards"))


def count_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count badges by year and name, excluding undated badges."""
    return steps.count_badges_per_year(Site(spark, folder).badges)


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sum comment scores by post."""
    return steps.aggregate_comment_totals(Site(spark, folder).comments).select(
        "post_id", "comments_total_score"
    )


def max_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum share of awards held by a single badge in each year."""
    shares = badge_share_per_year(Site(spark, folder).badges)
    return shares.groupBy("year").agg(F.max("share").alias("max_share"))


def argmax_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name of the most awarded badge in each year."""
    counts = steps.count_badges_per_year(Site(spark, folder).badges)
    return counts.groupBy("year").agg(best_by("name", "awards").alias("name"))


def group_with_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate questions and views by author, then join the display name on the grouping key."""
    site = Site(spark, folder)
    return site.users.select("id", "display_name").join(
        steps.aggregate_author_totals(site.posts), "id"
    )


def share_of_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each badge's share of the total awards in each year."""
    return badge_share_per_year(Site(spark, folder).badges).select(
        "year", "name", "share"
    )


def pivot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each post's selected vote counts into one zero-filled column per period."""
    return steps.pivot_period_vote_counts(Site(spark, folder).votes).drop("votes")


def reaggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the per-period counts of selected votes to one row per post."""
    period_counts = steps.count_votes_per_post_and_period(Site(spark, folder).votes)
    return period_counts.groupBy("post_id").agg(
        F.count("*").alias("periods"), F.sum("votes").alias("votes")
    )
