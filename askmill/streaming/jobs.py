"""Streaming jobs that process all available files in a directory's tables and then stop.

Each job stores its checkpoint and results in ``target``, which defaults to a new directory.
Rerunning with the same target processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from askmill.sources.site import Site
from askmill.streaming import (
    comment_leaders,
    comment_sessions,
    daily_votes,
    early_comments,
    period_votes,
    post_state,
    top_badges,
)
from askmill.workspace import make_unique_path


def stream_top_badge_per_year(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Find each year's most awarded badge from the badge stream, ignoring duplicate deliveries."""
    target = target or make_unique_path(spark, "top_badges")
    top_badges.start(Site(spark, folder).stream("badges"), target).awaitTermination()
    return top_badges.result(spark, target)


def stream_post_period_votes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count streamed votes of the selected types by period for each post with a title."""
    site = Site(spark, folder)
    target = target or make_unique_path(spark, "period_votes")
    period_votes.start(site.stream("votes"), site.posts, target).awaitTermination()
    return period_votes.result(spark, target)


def stream_comment_score_leaders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Find the top ten questions by total comment score from the comment stream."""
    site = Site(spark, folder)
    target = target or make_unique_path(spark, "comment_leaders")
    comments = site.stream("post_comments")
    comment_leaders.start(comments, site.posts, site.users, target).awaitTermination()
    return comment_leaders.result(spark, target)


def stream_daily_votes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count streamed votes by day and type, with a separate count of late votes."""
    target = target or make_unique_path(spark, "daily_votes")
    daily_votes.start(Site(spark, folder).stream("votes"), target).awaitTermination()
    return daily_votes.result(spark, target)


def stream_post_state(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return each post's latest version and view count increase from the update stream."""
    target = target or make_unique_path(spark, "post_state")
    post_state.start(
        Site(spark, folder).stream("post_updates"), target
    ).awaitTermination()
    return post_state.result(spark, target)


def stream_early_comments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Join the post and comment streams to find comments made within a day of their question."""
    site = Site(spark, folder)
    target = target or make_unique_path(spark, "early_comments")
    posts = site.stream("posts")
    comments = site.stream("post_comments")
    early_comments.start(posts, comments, target).awaitTermination()
    return early_comments.result(spark, target)


def stream_comment_sessions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Sessionize the comment stream by user."""
    target = target or make_unique_path(spark, "comment_sessions")
    comment_sessions.start(
        Site(spark, folder).stream("post_comments"), target
    ).awaitTermination()
    return comment_sessions.result(spark, target)
