"""Reports about the comments and answers on posts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.functions.dates import (
    SECONDS_PER_DAY,
    to_day,
    month_start,
    seconds_between,
)
from askmill.functions.votes import BOUNTY_START, DOWN, UP
from askmill.operators.joins import lookup_join
from askmill.operators.ranking import best_by, top_k_per_group
from askmill.operators.reshape import fan_out, fill_missing_months, pivot_counts
from askmill.operators.running import compute_value_positions
from askmill.plans import steps


def post_comment_totals(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the comment count, total score and maximum score for each post that has comments."""
    post_details = posts.select(F.col("id").alias("post_id"), "post_type_id", "title")
    return post_details.join(steps.aggregate_comment_totals(comments), "post_id")


def top_comments_per_post(comments: DataFrame, *, limit: int = 3) -> DataFrame:
    """Return each post's highest-scoring comments and its total comment score, after deduplication.

    The total is joined rather than computed with a window, which would prevent Spark from applying
    the top-k limit to heavily commented posts before the shuffle.
    """
    post_comments = comments.filter(F.isnotnull("post_id"))
    deduplicated = steps.deduplicate_events(
        post_comments, "post_id", "score", "user_id", "text"
    )
    totals = steps.aggregate_comment_totals(
        steps.deduplicate_events(post_comments, "post_id", "score")
    )
    top_comments = top_k_per_group(
        deduplicated, limit, ["post_id"], [F.desc("score"), "id"]
    )
    return top_comments.join(totals, "post_id").select(
        "post_id",
        "position",
        F.col("id").alias("comment_id"),
        "score",
        "user_id",
        "text",
        F.col("comments_total_score").alias("post_total_score"),
    )


def best_answer_per_question(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Find each answered question's top answer by net votes and compare it with the accepted answer."""
    unique_votes = steps.deduplicate_events(
        steps.filter_post_votes(votes, (UP, DOWN)), "post_id", "vote_type_id"
    )
    net_votes = unique_votes.groupBy(F.col("post_id").alias("answer_id")).agg(
        F.sum(F.when(F.col("vote_type_id") == UP, 1).otherwise(-1)).alias("net")
    )
    answers = (
        steps.select_answers(posts)
        .join(net_votes, "answer_id", "left")
        .select("post_id", "answer_id", or_zero("net").alias("net"))
    )
    questions = steps.select_questions(posts).select("post_id", "accepted_answer_id")
    is_accepted = F.col("answer_id") == F.col("accepted_answer_id")
    return (
        lookup_join(
            answers,
            questions,
            ["post_id"],
            spread_by=["answer_id"],
            hot=steps.find_hot_question_keys(posts),
        )
        .groupBy(F.col("post_id").alias("question_id"))
        .agg(
            F.count("*").alias("answers"),
            best_by("answer_id", "net").alias("best_answer_id"),
            F.max("net").alias("best_net_votes"),
            F.max(F.when(is_accepted, F.col("net"))).alias("accepted_net_votes"),
        )
        .withColumn(
            "accepted_is_best", F.col("accepted_net_votes") == F.col("best_net_votes")
        )
    )


def first_answer_times(posts: DataFrame) -> DataFrame:
    """Return question counts and the exact median and 90th percentile time to first answer per year.

    Answers that have a null creation date or predate their question are ignored.
    """
    questions = steps.select_dated_questions(posts).select(
        "post_id", "year", F.col("creation_date").alias("asked_at")
    )
    answers = steps.select_answers(posts).select(
        "post_id", "answer_id", "creation_date"
    )
    wait_times = (
        lookup_join(answers, questions, ["post_id"], spread_by=["answer_id"])
        .filter(F.col("creation_date") >= F.col("asked_at"))
        .groupBy("post_id", "year")
        .agg(F.min(seconds_between("asked_at", "creation_date")).alias("wait"))
    )
    answer_stats = (
        compute_value_positions(wait_times, "year", "wait")
        .groupBy("year")
        .agg(
            F.sum("copies").alias("answered"),
            F.sum(F.when(F.col("wait") < SECONDS_PER_DAY, F.col("copies"))).alias(
                "in_day"
            ),
            _wait_time_quantile(1, 2).alias("median_seconds"),
            _wait_time_quantile(9, 10).alias("p90_seconds"),
        )
    )
    yearly_totals = questions.groupBy("year").agg(F.count("*").alias("questions"))
    return yearly_totals.join(answer_stats, "year", "left").select(
        "year",
        "questions",
        (F.col("questions") - or_zero("answered")).alias("unanswered"),
        or_zero("in_day").alias("answered_in_day"),
        "median_seconds",
        "p90_seconds",
    )


def unanswered_backlog(posts: DataFrame) -> DataFrame:
    """Count the questions asked and resolved per month, and the open ``backlog`` at month end.

    A question is resolved (``settled``) at its first dated answer or its closure, whichever comes
    first, clamped to no earlier than its creation date.
    """
    first_answers = (
        steps.select_answers(posts)
        .groupBy("post_id")
        .agg(F.min("creation_date").alias("answered"))
    )
    answered_or_closed_at = F.least("answered", "closed_date")
    resolved_at = F.when(
        answered_or_closed_at.isNotNull(),
        F.greatest(answered_or_closed_at, "creation_date"),
    )
    status_changes = fan_out(
        {"month": month_start(event_time), "change": F.lit(event_type)}
        for event_type, event_time in [
            ("asked", "creation_date"),
            ("settled", resolved_at),
        ]
    )
    events = (
        steps.select_dated_questions(posts)
        .join(first_answers, "post_id", "left")
        .select(status_changes)
        .dropna()
    )
    monthly_counts = pivot_counts(
        events, ["month"], F.col("change"), {"asked": "asked", "settled": "settled"}
    )
    # An unpartitioned window is safe here because there is only one row per month.
    backlog = F.sum(F.col("asked") - F.col("settled")).over(Window.orderBy("month"))
    return fill_missing_months(monthly_counts, "month").withColumn("backlog", backlog)


def bounty_outcomes(posts: DataFrame, votes: DataFrame, *, days: int = 7) -> DataFrame:
    """Count the question bounties answered within ``days`` calendar days, by bounty amount.

    Bounties and answers are pre-aggregated per question and day, then joined on each day in the range.
    """
    bounties = steps.get_deduplicated_dated_votes(
        votes, [BOUNTY_START], "bounty_amount"
    )
    bounty_keys = ["post_id", "day", "bounty_amount"]
    answers_by_day = steps.select_answers(posts).groupBy(
        "post_id", to_day("creation_date").alias("answer_day")
    )
    return (
        bounties.groupBy(*bounty_keys)
        .agg(F.count("*").alias("bounties"))
        .join(steps.select_questions(posts), "post_id", "semi")
        .withColumn(
            "answer_day", F.explode(F.sequence("day", F.date_add("day", days - 1)))
        )
        .join(
            answers_by_day.agg(F.count("*").alias("answers")),
            ["post_id", "answer_day"],
            "left",
        )
        .groupBy(*bounty_keys, "bounties")
        .agg(or_zero(F.sum("answers")).alias("answers"))
        .groupBy("bounty_amount")
        .agg(
            F.sum("bounties").alias("bounties"),
            F.sum(F.when(F.col("answers") > 0, F.col("bounties")).otherwise(0)).alias(
                "answered_bounties"
            ),
            (F.sum(F.col("answers") * F.col("bounties")) / F.sum("bounties")).alias(
                "answers_per_bounty"
            ),
        )
    )


def _wait_time_quantile(numerator: int, denominator: int) -> Column:
    """Build an aggregate expression for the given nearest-rank quantile of a year's wait times."""
    reaches_quantile = (
        F.col("last_position") * denominator >= F.col("group_size") * numerator
    )
    return F.min(F.when(reaches_quantile, F.col("wait")))
