"""DataFrame implementations of the five core reports. See ``core_sql`` for the SQL equivalents.

Inputs are not deduplicated. Sums ignore nulls, an all-null sum is null and ranks last, and null
join keys never match. A duplicate id in users or posts duplicates the report row but never
inflates its total.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.dates import format_year
from askmill.functions.periods import COVID_PERIODS, Periods
from askmill.functions.posts import QUESTION, has_title
from askmill.functions.votes import SELECTED_VOTE_TYPES
from askmill.operators.ranking import EARLY_LIMIT_ROWS, best_by, top_k, top_k_per_group
from askmill.plans import steps


def posts_per_year(posts: DataFrame) -> DataFrame:
    """Count posts of all types per year. Undated posts have a null year and sort first."""
    return (
        posts.groupBy(F.year("creation_date").alias("year"))
        .agg(F.count("*").alias("total_number"))
        .orderBy("year")
        .withColumn("year", format_year("year"))
    )


def top_users_by_views(
    users: DataFrame,
    posts: DataFrame,
    *,
    question_type: int = QUESTION,
    limit: int = 10,
) -> DataFrame:
    """Return the known users with the most question views, breaking ties by lowest id."""
    authors = users.join(steps.aggregate_author_totals(posts, question_type), "id")
    return top_k(
        authors, limit, [F.desc("total_views")], ["id", "display_name", "total_views"]
    )


def top_badge_per_year(badges: DataFrame) -> DataFrame:
    """Return each year's most awarded badge. ``max_percentage`` is its share as a fraction from 0 to 1."""
    return (
        select_top_badge_per_year(steps.count_badges_per_year(badges))
        .drop("awards")
        .orderBy("year")
    )


def select_top_badge_per_year(badge_counts: DataFrame) -> DataFrame:
    """Select each year's top badge from counts by year and name, breaking ties by ascending name."""
    top_badges = badge_counts.groupBy("year").agg(
        best_by("name", "awards").alias("name"),
        F.max("awards").alias("awards"),
        (F.max("awards") / F.sum("awards")).alias("max_percentage"),
    )
    return top_badges.withColumn("year", format_year("year"))


def top_questions_by_comment_score(
    comments: DataFrame,
    posts: DataFrame,
    users: DataFrame,
    *,
    question_type: int = QUESTION,
    limit: int = 10,
) -> DataFrame:
    """Return known authors' questions with the highest total comment score, breaking ties by lowest id.

    ``comment_count`` is the value stored on the post; it is not recomputed.
    """
    return best_commented_questions(comments, posts, users, question_type, limit).drop(
        "post_id"
    )


def best_commented_questions(
    comments: DataFrame,
    posts: DataFrame,
    users: DataFrame,
    question_type: int = QUESTION,
    limit: int = 10,
) -> DataFrame:
    """Return the rows of ``top_questions_by_comment_score`` with a leading ``post_id`` column."""
    sort_order = [F.desc("comments_total_score"), "post_id"]
    question_cols = ["title", "comment_count", "view_count", "comments_total_score"]
    author_cols = ["display_name", "reputation", "location"]

    questions = steps.select_questions(posts, question_type).filter(
        F.isnotnull("owner_user_id")
    )
    scored_questions = questions.join(
        steps.aggregate_comment_totals(comments), "post_id"
    )
    if limit <= EARLY_LIMIT_ROWS:
        # Only each owner's top k questions can qualify, so pruning first avoids skew in the final join.
        candidates = top_k_per_group(
            scored_questions, limit, ["owner_user_id"], sort_order + question_cols
        )
        with_authors = candidates.join(
            steps.select_users_as_owners(users, *author_cols), "owner_user_id"
        )
    else:
        with_authors = steps.with_owners(
            scored_questions, users, *author_cols, hot=steps.find_hot_owner_keys(posts)
        )
    return top_k(
        with_authors, limit, sort_order, ["post_id", *question_cols, *author_cols]
    )


def top_posts_by_period_votes(
    posts: DataFrame,
    votes: DataFrame,
    *,
    vote_types: Sequence[int] = SELECTED_VOTE_TYPES,
    periods: Periods = COVID_PERIODS,
    limit: int = 20,
) -> DataFrame:
    """Return the titled posts with the most votes of the given types in the ``during`` period.

    Each row includes the before, during and after counts. Ties are broken by total votes, then by id.
    """
    vote_counts = steps.pivot_period_vote_counts(votes, vote_types, periods)
    voted_posts = steps.select_post_titles_and_dates(posts.filter(has_title())).join(
        vote_counts.filter(F.col("during_covid_votes") > 0), "post_id"
    )
    sort_order = [F.desc("during_covid_votes"), F.desc("votes"), "post_id"]
    return top_k(
        voted_posts, limit, sort_order, ["title", "date", *vote_counts.columns]
    )
