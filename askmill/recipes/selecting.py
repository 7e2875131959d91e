"""Recipes for selecting, renaming and deriving columns, and for filtering rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.periods import BEFORE
from askmill.functions.posts import has_title, is_question
from askmill.functions.votes import has_vote_type
from askmill.plans import steps
from askmill.sources.site import Site


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select each user's ID and display name."""
    return Site(spark, folder).users.select("id", "display_name")


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the post columns ``id`` and ``creation_date`` to ``post_id`` and ``date``."""
    posts = Site(spark, folder).posts.select("id", "title", "creation_date")
    return posts.withColumnsRenamed({"id": "post_id", "creation_date": "date"})


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Add a derived ``year`` column and a constant ``default_period`` column to votes."""
    votes = Site(spark, folder).votes.select("id", "post_id", "creation_date")
    return votes.withColumns(
        {"year": F.year("creation_date"), "default_period": F.lit(BEFORE)}
    )


def reorder_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Join posts to their vote counts and move the join key, ``post_id``, from first column to third."""
    site = Site(spark, folder)
    counts = steps.pivot_period_vote_counts(site.votes)
    voted_posts = steps.select_post_titles_and_dates(site.posts).join(counts, "post_id")
    return voted_posts.select("title", "date", *counts.columns)


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Filter posts to questions using an equality predicate."""
    return Site(spark, folder).posts.filter(is_question())


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to down, offensive and spam votes using an IN predicate."""
    return Site(spark, folder).votes.filter(has_vote_type())


def filter_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to posts with a non-empty title using NOT IN, which also drops nulls."""
    return (
        Site(spark, folder).posts.filter(~F.col("title").isin("")).select("id", "title")
    )


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to posts with a non-null title. Empty titles are kept."""
    return Site(spark, folder).posts.filter(F.isnotnull("title")).select("id", "title")


def filter_compare_and(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to posts with both a title and at least one selected vote in the ``during`` period."""
    site = Site(spark, folder)
    voted_posts = steps.select_post_titles_and_dates(site.posts).join(
        steps.pivot_period_vote_counts(site.votes), "post_id"
    )
    filtered = voted_posts.filter(has_title() & (F.col("during_covid_votes") > 0))
    return filtered.select("post_id", "title", "during_covid_votes")
