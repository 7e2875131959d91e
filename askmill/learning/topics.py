"""Fit a topic model to question titles and compare topic shares before, during and after a date range."""

from datetime import datetime

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.periods import PERIOD_NAMES, span_label
from askmill.functions.posts import has_title, tokenize_title
from askmill.learning.common import HASH_WIDTH
from askmill.learning.mixture import fit_mixture
from askmill.operators.ranking import top_k_per_group
from askmill.operators.reshape import pivot_counts, with_group_share
from askmill.plans.steps import select_questions
from askmill.workspace import checkpoint


def title_topics(
    posts: DataFrame,
    *,
    topics: int = 12,
    start: datetime = datetime(2019, 1, 1),
    end: datetime = datetime(2022, 1, 1),
    hash_width: int = HASH_WIDTH,
    seed: int = 0,
) -> DataFrame:
    """Return one row per topic with its ``top_words``, ``questions`` count and share of each period.

    The periods are before, during and after ``[start, end)``. Each period's shares sum to 1.
    Titles with no usable words are grouped into a separate row with a null topic and null top words.
    """
    assignments = checkpoint(
        assign_question_topics(posts, topics=topics, hash_width=hash_width, seed=seed)
    )
    counts = pivot_counts(
        assignments,
        ["topic"],
        span_label("creation_date", start, end),
        {period: period for period in PERIOD_NAMES},
        total="questions",
    )
    # An unpartitioned window is safe here because there is only one row per topic.
    shares = [
        F.try_divide(period, F.sum(period).over(Window.partitionBy())).alias(
            f"{period}_share"
        )
        for period in PERIOD_NAMES
    ]
    return counts.join(top_words(assignments), "topic", "left").select(
        "topic", "top_words", "questions", *shares
    )


def assign_question_topics(
    posts: DataFrame, *, topics: int = 12, hash_width: int = HASH_WIDTH, seed: int = 0
) -> DataFrame:
    """Assign each titled question a ``topic``, or null if removing English stop words leaves no ``words``."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    words = F.array_distinct(
        F.filter(tokenize_title(), lambda word: ~word.isin(stop_words))
    ).alias("words")
    questions = select_questions(posts).filter(has_title())
    titles = checkpoint(questions.select("post_id", "creation_date", words))
    has_words = F.size("words") > 0
    model = fit_mixture(
        titles.filter(has_words), "words", topics, width=hash_width, seed=seed
    )
    return model.assign(titles, "words").withColumn(
        "topic", F.when(has_words, F.col("topic"))
    )


def top_words(assignments: DataFrame, k: int = 8) -> DataFrame:
    """Return each topic's top ``k`` words in rank order, favouring those frequent in it and rare elsewhere."""
    word_counts = (
        assignments.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    word_shares = with_group_share(word_counts, ["word"], "count", "all_uses")
    ranked = top_k_per_group(
        word_shares, k, ["topic"], [(F.col("count") * F.col("share")).desc(), "word"]
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    return ranked.groupBy("topic").agg(
        F.array_join(sorted_words, ", ").alias("top_words")
    )
