"""Reconciliation of stored counts and the author reports against the exported rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.plans import steps


def comment_count_drift(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return posts whose stored comment count is null or differs from the deduplicated count."""
    actual_counts = (
        steps.deduplicate_events(comments, "post_id")
        .groupBy("post_id")
        .agg(F.count("*").alias("counted"))
    )
    stored_counts = posts.select(
        F.col("id").alias("post_id"), F.col("comment_count").alias("stored_count")
    )
    return (
        stored_counts.join(actual_counts, "post_id", "left")
        .select("post_id", "stored_count", or_zero("counted").alias("counted_comments"))
        .filter(~F.col("stored_count").eqNullSafe(F.col("counted_comments")))
        .withColumn("difference", F.col("stored_count") - F.col("counted_comments"))
    )


def question_exclusions(
    posts: DataFrame, users: DataFrame, comments: DataFrame
) -> DataFrame:
    """Count the questions and views the author reports include or exclude, by year and reason.

    Questions are pre-aggregated by owner to avoid skew in the join with users.
    """
    commented_posts = comments.select(
        "post_id", F.lit(True).alias("is_commented")
    ).distinct()
    owner_totals = (
        steps.select_questions(posts)
        .join(commented_posts, "post_id", "left")
        .groupBy("owner_user_id", F.year("creation_date").alias("year"), "is_commented")
        .agg(F.count("*").alias("questions"), F.sum("view_count").alias("total_views"))
    )
    known_owners = steps.select_users_as_owners(users).withColumn(
        "is_known", F.lit(True)
    )
    status = (
        F.when(F.isnull("owner_user_id"), "no_owner")
        .when(F.isnull("is_known"), "unknown_owner")
        .when(F.isnull("is_commented"), "no_comment")
        .otherwise("included")
    )
    return (
        owner_totals.join(known_owners, "owner_user_id", "left")
        .groupBy("year", status.alias("status"))
        .agg(
            F.sum("questions").alias("questions"),
            F.sum("total_views").alias("total_views"),
        )
    )
