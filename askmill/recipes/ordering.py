"""Sort, top-k and union recipes. Every sort uses an ID as the final tiebreaker to be deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators import ranking
from askmill.operators.reshape import union_tables
from askmill.plans import steps
from askmill.sources.site import Site
from askmill.workspace import checkpoint


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sort question owners by total views, descending with nulls last."""
    totals = steps.aggregate_author_totals(Site(spark, folder).posts).select(
        "id", "total_views"
    )
    return totals.orderBy(F.desc("total_views"), "id")


def sort_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sort voted posts by selected votes in the ``during`` period, then overall, both descending."""
    counts = steps.pivot_period_vote_counts(Site(spark, folder).votes)
    projected = counts.select("post_id", "during_covid_votes", "votes")
    return projected.orderBy(F.desc("during_covid_votes"), F.desc("votes"), "post_id")


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten posts by total comment score."""
    totals = steps.aggregate_comment_totals(
        Site(spark, folder).comments.filter(F.isnotnull("post_id"))
    )
    score_column = "comments_total_score"
    return ranking.top_k(totals, 10, [F.desc(score_column)], ["post_id", score_column])


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the three per-period vote counts by column name, filling missing columns with null."""
    # Checkpoint so that the three branches of the union do not each rescan the votes.
    counts = checkpoint(
        steps.count_votes_per_post_and_period(Site(spark, folder).votes)
    )
    return union_tables(
        counts.filter(F.col("period") == period).select(
            "post_id", F.col("votes").alias(name)
        )
        for period, name in steps.PERIOD_VOTE_COLUMNS.items()
    )
