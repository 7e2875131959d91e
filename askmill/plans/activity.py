"""Reports that combine multiple activity types."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.functions.dates import month_index, month_start
from askmill.functions.posts import is_answer, is_question
from askmill.functions.votes import SELECTED_VOTE_TYPES
from askmill.operators.reshape import fill_missing_months, union_tables
from askmill.plans import steps


def monthly_site_activity(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    badges: DataFrame,
    votes: DataFrame,
) -> DataFrame:
    """Return gap-filled monthly counts of each activity type, with year-over-year question growth."""

    def count_by_month(df: DataFrame, time_col: str, **counts) -> DataFrame:
        grouped = df.filter(F.isnotnull(time_col)).groupBy(
            month_start(time_col).alias("month")
        )
        return grouped.agg(*(count.alias(name) for name, count in counts.items()))

    counts = union_tables(
        [
            count_by_month(users, "creation_date", new_users=F.count("*")),
            count_by_month(
                posts.filter(is_question() | is_answer()),
                "creation_date",
                questions=F.count_if(is_question()),
                answers=F.count_if(is_answer()),
            ),
            count_by_month(comments, "creation_date", comment_rows=F.count("*")),
            count_by_month(badges, "date", badges=F.count("*")),
            count_by_month(votes, "creation_date", votes=F.count("*")),
        ]
    )
    measures = counts.columns[1:]
    monthly_counts = counts.groupBy("month").agg(
        *(or_zero(F.sum(name)).alias(name) for name in measures)
    )
    yoy_window = Window.partitionBy(F.month("month")).orderBy("month")
    yoy_growth = F.try_divide("questions", F.lag("questions").over(yoy_window)) - 1
    return fill_missing_months(monthly_counts, "month").withColumn(
        "questions_growth", yoy_growth
    )


def user_activity_profile(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    badges: DataFrame,
    votes: DataFrame,
    *,
    vote_types: tuple[int, ...] = SELECTED_VOTE_TYPES,
) -> DataFrame:
    """Summarise posts, comments, badges and votes received per user, including inactive users.

    Each table is aggregated to one row per user first, so the last three joins share one partitioning.
    """
    votes_per_post = (
        steps.filter_post_votes(votes, vote_types)
        .groupBy(F.col("post_id").alias("id"))
        .agg(F.count("*").alias("votes"))
    )
    post_stats = (
        posts.join(votes_per_post, "id", "left")
        .groupBy(F.col("owner_user_id").alias("id"))
        .agg(
            F.count_if(is_question()).alias("questions"),
            F.count_if(is_answer()).alias("answers"),
            F.sum(F.when(is_question(), F.col("view_count"))).alias("total_views"),
            F.sum("votes").alias("selected_votes"),
            F.max("creation_date").alias("last_post"),
        )
    )
    comment_stats = comments.groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("comment_rows"),
        F.sum("score").alias("comment_score"),
        F.max("creation_date").alias("last_comment"),
    )
    badge_counts = badges.groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("badges")
    )
    return (
        users.join(post_stats, "id", "left")
        .join(comment_stats, "id", "left")
        .join(badge_counts, "id", "left")
        .fillna(0, ["questions", "answers", "comment_rows", "badges", "selected_votes"])
        .select(
            "id",
            "display_name",
            "questions",
            "answers",
            "total_views",
            "comment_rows",
            "comment_score",
            "badges",
            "selected_votes",
            F.greatest("last_post", "last_comment").alias("last_active"),
        )
    )


def signup_cohort_retention(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compute the share of each monthly signup cohort that posts or comments, by months since signup."""
    user_cohorts = users.filter(F.isnotnull("creation_date")).select(
        F.col("id").alias("user_id"), month_start("creation_date").alias("cohort")
    )
    active_months = (
        steps.get_user_actions(posts, comments)
        .select("user_id", month_index("creation_date").alias("month"))
        .distinct()
    )
    active_counts = (
        active_months.join(user_cohorts, "user_id")
        .withColumn("months_since", F.col("month") - month_index("cohort"))
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort", "months_since")
        .agg(F.count("*").alias("active_users"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort").agg(
        F.count("*").alias("cohort_users")
    )
    retention = F.col("active_users") / F.col("cohort_users")
    return active_counts.join(cohort_sizes, "cohort").withColumn("retention", retention)
