"""Approximate aggregation jobs. Each runs on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from askmill.sketches.active_users import active_users, store_monthly_summaries
from askmill.sketches.views import view_quantiles
from askmill.sketches.voted_posts import most_voted_posts, period_overlap
from askmill.sources.site import Site
from askmill.workspace import make_unique_path


def approx_active_users(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate the number of distinct users who posted or commented per month, per year and overall."""
    site = Site(spark, folder)
    target = target or make_unique_path(spark, "monthly_users")
    return active_users(store_monthly_summaries(site.posts, site.comments, target))


def approx_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of question views per year."""
    return view_quantiles(Site(spark, folder).posts)


def approx_most_voted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Find posts with at least 0.2% of a year's votes and estimate their vote counts."""
    return most_voted_posts(Site(spark, folder).votes)


def approx_period_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap in posts that received selected votes for each pair of periods."""
    return period_overlap(Site(spark, folder).votes)
