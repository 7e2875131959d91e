"""Intermediate transformations shared by several reports.

Totals are aggregated before any join, because Spark does not push an aggregation below a join by
itself. Each task then reduces a hot post or author key to one row before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName
from askmill.functions.dates import to_day, format_day
from askmill.functions.periods import COVID_PERIODS, PERIOD_NAMES, Periods
from askmill.functions.posts import QUESTION, is_answer, is_question
from askmill.functions.votes import SELECTED_VOTE_TYPES, has_vote_type
from askmill.operators.joins import HotKeys, lookup_join
from askmill.operators.reshape import pivot_counts

PERIOD_VOTE_COLUMNS = {period: f"{period}_covid_votes" for period in PERIOD_NAMES}


def select_questions(posts: DataFrame, question_type: int = QUESTION) -> DataFrame:
    """Filter posts to questions, renaming ``id`` to ``post_id``."""
    return posts.filter(is_question(question_type)).withColumnRenamed("id", "post_id")


def select_dated_questions(posts: DataFrame) -> DataFrame:
    """Select questions with a non-null creation date and add a ``year`` column."""
    dated_questions = select_questions(posts).filter(F.isnotnull("creation_date"))
    return dated_questions.withColumn("year", F.year("creation_date"))


def select_answers(posts: DataFrame) -> DataFrame:
    """Select answers with a non-null ``parent_id``, renaming it to ``post_id`` and ``id`` to ``answer_id``."""
    answers = posts.filter(is_answer() & F.isnotnull("parent_id"))
    return answers.withColumnsRenamed({"id": "answer_id", "parent_id": "post_id"})


def map_posts_to_questions(posts: DataFrame) -> DataFrame:
    """Map the ``id`` of each question and answer to its ``question_id``."""
    question_id = F.when(is_question(), F.col("id")).otherwise(F.col("parent_id"))
    return posts.filter(is_question() | is_answer()).select(
        "id", question_id.alias("question_id"), is_question().alias("is_question")
    )


def select_users_as_owners(users: DataFrame, *columns: str) -> DataFrame:
    """Select the given user columns, with ``owner_user_id`` as the join key for posts."""
    return users.select(F.col("id").alias("owner_user_id"), *columns)


def find_hot_owner_keys(posts: DataFrame) -> HotKeys:
    """Find owners with enough questions to skew a join on ``owner_user_id``."""
    return HotKeys.of(select_questions(posts), ["owner_user_id"])


def find_hot_question_keys(posts: DataFrame) -> HotKeys:
    """Find questions with enough answers to skew a join on ``post_id``."""
    return HotKeys.of(select_answers(posts), ["post_id"])


def with_owners(
    questions: DataFrame,
    users: DataFrame,
    *columns: str,
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join the given owner columns to each question, distributing hot keys across tasks to reduce skew."""
    owners = select_users_as_owners(users, *columns)
    return lookup_join(
        questions, owners, ["owner_user_id"], spread_by=["post_id"], how=how, hot=hot
    )


def select_post_titles_and_dates(posts: DataFrame) -> DataFrame:
    """Select each post's ``title``, creation ``date`` formatted as a string, and ``post_id``."""
    return posts.select(
        "title", format_day("creation_date").alias("date"), F.col("id").alias("post_id")
    )


def deduplicate_events(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``id`` and the given columns of comments, badges or votes, dropping redelivered duplicates."""
    return events.select("id", *columns).distinct()


def get_user_actions(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``creation_date`` for each post and comment where both are non-null."""
    post_actions = posts.select(
        F.col("owner_user_id").alias("user_id"), "creation_date"
    )
    actions = post_actions.unionByName(comments.select("user_id", "creation_date"))
    return actions.filter(F.isnotnull("user_id") & F.isnotnull("creation_date"))


def aggregate_author_totals(
    posts: DataFrame, question_type: int = QUESTION
) -> DataFrame:
    """Compute the number of ``questions`` and their ``total_views`` per owner ``id``."""
    return (
        posts.filter(is_question(question_type) & F.isnotnull("owner_user_id"))
        .groupBy(F.col("owner_user_id").alias("id"))
        .agg(F.count("*").alias("questions"), F.sum("view_count").alias("total_views"))
    )


def aggregate_comment_totals(comments: DataFrame) -> DataFrame:
    """Compute ``comment_rows``, ``comments_total_score`` and ``best_comment_score`` per ``post_id``."""
    return comments.groupBy("post_id").agg(
        F.count("*").alias("comment_rows"),
        F.sum("score").alias("comments_total_score"),
        F.max("score").alias("best_comment_score"),
    )


def count_badges_per_year(badges: DataFrame) -> DataFrame:
    """Count ``awards`` per ``year`` and ``name``. Null dates are dropped; null names form their own group."""
    return (
        badges.filter(F.isnotnull("date"))
        .groupBy(F.year("date").alias("year"), "name")
        .agg(F.count("*").alias("awards"))
    )


def filter_post_votes(
    votes: DataFrame, vote_types: Sequence[int] = SELECTED_VOTE_TYPES
) -> DataFrame:
    """Filter to votes of the given types with a non-null ``post_id``."""
    return votes.filter(has_vote_type(vote_types) & F.isnotnull("post_id"))


def get_deduplicated_dated_votes(
    votes: DataFrame, vote_types: Sequence[int], *columns: str
) -> DataFrame:
    """Return deduplicated, dated votes of the given types, with ``post_id``, ``day`` and the given columns."""
    dated_votes = filter_post_votes(votes, vote_types).filter(
        F.isnotnull("creation_date")
    )
    return deduplicate_events(
        dated_votes, "post_id", to_day("creation_date").alias("day"), *columns
    )


def count_votes_per_post_and_period(
    votes: DataFrame,
    vote_types: Sequence[int] = SELECTED_VOTE_TYPES,
    periods: Periods = COVID_PERIODS,
) -> DataFrame:
    """Count ``votes`` of the given types per ``post_id`` and ``period``."""
    period = periods.label("creation_date").alias("period")
    return (
        filter_post_votes(votes, vote_types)
        .groupBy("post_id", period)
        .agg(F.count("*").alias("votes"))
    )


def pivot_period_vote_counts(
    votes: DataFrame,
    vote_types: Sequence[int] = SELECTED_VOTE_TYPES,
    periods: Periods = COVID_PERIODS,
) -> DataFrame:
    """Count votes of the given types per ``post_id``, with one column per period and a ``votes`` total."""
    period_label = periods.label("creation_date")
    filtered_votes = filter_post_votes(votes, vote_types)
    return pivot_counts(
        filtered_votes, ["post_id"], period_label, PERIOD_VOTE_COLUMNS, total="votes"
    )
