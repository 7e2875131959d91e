"""Reports about tags. Tags are case-sensitive, and a question counts once per distinct tag."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.periods import COVID_PERIODS, PERIOD_NAMES, Periods
from askmill.functions.posts import parse_tags
from askmill.functions.votes import SELECTED_VOTE_TYPES, has_vote_type
from askmill.operators.joins import lookup_join
from askmill.operators.ranking import top_k_per_group
from askmill.operators.reshape import fan_out
from askmill.plans import steps
from askmill.session import shuffle_partitions
from askmill.workspace import checkpoint


def top_tags_per_year(posts: DataFrame, *, limit: int = 10) -> DataFrame:
    """Return each year's most used tags, with their share of that year's questions, including untagged ones."""
    questions = steps.select_dated_questions(posts)
    tag_counts = (
        questions.select("year", F.explode(parse_tags()).alias("tag"))
        .groupBy("year", "tag")
        .agg(F.count("*").alias("questions"))
    )
    yearly_totals = questions.groupBy("year").agg(F.count("*").alias("asked"))
    share = F.col("questions") / F.col("asked")
    return (
        top_k_per_group(tag_counts, limit, ["year"], [F.desc("questions"), "tag"])
        .join(yearly_totals, "year")
        .select("year", "position", "tag", "questions", share.alias("share"))
    )


def top_questions_per_tag(
    posts: DataFrame, comments: DataFrame, users: DataFrame, *, limit: int = 10
) -> DataFrame:
    """Return the top questions per tag by total comment score, limited to authors in ``users``."""
    scored = steps.select_questions(posts).join(
        steps.aggregate_comment_totals(comments), "post_id"
    )
    with_authors = steps.with_owners(
        scored, users, "display_name", hot=steps.find_hot_owner_keys(posts)
    )
    with_tags = with_authors.withColumn("tag", F.explode(parse_tags()))
    top_questions = top_k_per_group(
        with_tags, limit, ["tag"], [F.desc("comments_total_score"), "post_id"]
    )
    return top_questions.select(
        "tag", "position", "post_id", "title", "comments_total_score", "display_name"
    )


def top_answerers_per_tag(
    posts: DataFrame, users: DataFrame, *, limit: int = 5
) -> DataFrame:
    """Return the top answerers in ``users`` per tag, ranked by accepted answers, then total answers."""
    answers = steps.select_answers(posts).select(
        "post_id", "answer_id", "owner_user_id"
    )
    questions = steps.select_questions(posts).select(
        "post_id", "accepted_answer_id", "tags"
    )
    answer_counts = (
        lookup_join(answers, questions, ["post_id"], spread_by=["answer_id"])
        .withColumn("tag", F.explode(parse_tags()))
        .groupBy("tag", "owner_user_id")
        .agg(
            F.count_if(F.col("answer_id") == F.col("accepted_answer_id")).alias(
                "accepted_answers"
            ),
            F.count("*").alias("answers"),
        )
        .join(steps.select_users_as_owners(users, "display_name"), "owner_user_id")
        .withColumnRenamed("owner_user_id", "user_id")
    )
    order_by = [F.desc("accepted_answers"), F.desc("answers"), "user_id"]
    top_answerers = top_k_per_group(answer_counts, limit, ["tag"], order_by)
    return top_answerers.select(
        "tag", "position", "user_id", "display_name", "accepted_answers", "answers"
    )


def tag_period_votes(
    posts: DataFrame,
    votes: DataFrame,
    *,
    vote_types: tuple[int, ...] = SELECTED_VOTE_TYPES,
    periods: Periods = COVID_PERIODS,
) -> DataFrame:
    """Return the given vote types' share of all question and answer votes per tag and period.

    Votes are aggregated to one row per post and then per question before tags are joined, so both
    joins are one-to-one.
    """
    count_exprs = {}
    for period in PERIOD_NAMES:
        in_period = F.col("period") == period
        count_exprs[f"all_{period}"] = F.count_if(in_period)
        count_exprs[f"selected_{period}"] = F.count_if(
            in_period & has_vote_type(vote_types)
        )
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]

    per_post = (
        votes.withColumn("period", periods.label("creation_date"))
        .groupBy(F.col("post_id").alias("id"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    per_question = (
        steps.map_posts_to_questions(posts)
        .join(per_post, "id")
        .groupBy(F.col("question_id").alias("post_id"))
        .agg(*sum_exprs)
    )
    per_tag = (
        per_question.join(steps.select_questions(posts), "post_id")
        .withColumn("tag", F.explode(parse_tags()))
        .groupBy("tag")
        .agg(*sum_exprs)
    )
    unpivoted_periods = fan_out(
        {
            "period": F.lit(period),
            "all_votes": F.col(f"all_{period}"),
            "selected_votes": F.col(f"selected_{period}"),
        }
        for period in PERIOD_NAMES
    )
    return (
        per_tag.select("tag", unpivoted_periods)
        .filter(F.col("all_votes") > 0)
        .withColumn("selected_share", F.col("selected_votes") / F.col("all_votes"))
    )


def frequent_tag_sets(
    posts: DataFrame, *, min_support: float = 0.001, min_questions: int = 3
) -> DataFrame:
    """Find frequent itemsets of two or more tags that co-occur on questions.

    A set must appear in at least ``min_questions`` questions and a ``min_support`` fraction of all
    tagged questions. FP-growth avoids enumerating each question's tag combinations. Only frequent
    tags are collected to the driver, at most the mean tags per question divided by ``min_support``.
    """
    tag_lists = steps.select_questions(posts).select(parse_tags().alias("items"))
    transactions = checkpoint(tag_lists.filter(F.size("items") > 0))
    transaction_count = transactions.count()
    min_count = max(
        min_questions, ceil(Fraction(str(min_support)) * transaction_count), 1
    )
    fp_growth = FPGrowth(
        # Subtract 0.5 so that rounding inside FPGrowth cannot raise the count threshold.
        minSupport=(min_count - 0.5) / max(transaction_count, min_count),
        numPartitions=shuffle_partitions(posts.sparkSession),
    )
    itemsets = fp_growth.fit(transactions).freqItemsets
    formatted_tags = F.concat(
        F.lit("<"), F.array_join(F.sort_array("items"), "><"), F.lit(">")
    )
    return itemsets.filter(
        (F.size("items") >= 2) & (F.col("freq") >= min_count)
    ).select(
        formatted_tags.alias("tag_set"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("questions"),
        (F.col("freq") / transaction_count).alias("support"),
    )
