"""Suggest tags for a question based on the words in its title.

The model is a table of association weights for co-occurring words and tags. Training is an aggregation
and scoring is a join, so neither the vocabulary nor the tags need to fit on one machine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.functions.posts import has_title, parse_tags, tokenize_title
from askmill.learning.common import (
    FIRST_HELD_OUT_YEAR,
    ModelResult,
    exact_sum,
    save_report,
)
from askmill.operators.joins import HotKeys, lookup_join, adaptive_lookup_join
from askmill.operators.ranking import top_k, top_k_per_group
from askmill.operators.reshape import union_tables
from askmill.plans.steps import select_dated_questions
from askmill.session import shuffle_partitions
from askmill.workspace import checkpoint, materialize_to_parquet


def suggest_question_tags(
    posts: DataFrame,
    folder: str,
    *,
    suggestions: int = 3,
    held_out_from: int = FIRST_HELD_OUT_YEAR,
) -> ModelResult:
    """Train and save a model, then suggest tags for each held-out question that has a title.

    A tagged question is a hit if any of its tags was suggested. The report compares the hit rate
    with a baseline that always suggests the most used tags.
    """
    questions = select_dated_questions(posts).filter(has_title())
    held_out = questions.filter(F.col("year") >= held_out_from)
    model_folder = f"{folder}/model"
    train(questions.filter(F.col("year") < held_out_from), model_folder)
    suggested = checkpoint(suggest(held_out, model_folder, suggestions))

    predictions = suggested.groupBy("post_id").agg(F.collect_list("tag").alias("picks"))
    most_used = _get_most_used_tags(
        posts.sparkSession, model_folder, suggestions
    ).collect()
    baseline_tags = F.lit([row.tag for row in most_used]).cast("array<string>")
    labels = held_out.select("post_id", parse_tags().alias("actual")).filter(
        F.size("actual") > 0
    )
    metrics = labels.join(predictions, "post_id").agg(
        F.count("*").alias("tested_questions"),
        F.avg(F.arrays_overlap("actual", "picks").cast("int")).alias("hit_share"),
        F.avg(F.arrays_overlap("actual", baseline_tags).cast("int")).alias(
            "hit_share_of_most_used"
        ),
    )
    return save_report(suggested, metrics.collect()[0].asDict(), folder)


def train(questions: DataFrame, model_folder: str, *, smoothing: float = 3.0) -> None:
    """Write tag counts and weights measuring how much each word raises a tag above its base rate.

    Every co-occurring word-tag pair gets a weight. ``smoothing`` shrinks the weights of rare words.
    """
    tagged = questions.select(
        F.array_distinct(tokenize_title()).alias("words"), parse_tags().alias("tags")
    )
    tagged = checkpoint(tagged.filter(F.size("tags") > 0))
    word_tags = tagged.select(F.explode("words").alias("word"), "tags")

    tag_counts = (
        tagged.select(F.explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("uses"))
    )
    tag_counts = materialize_to_parquet(tag_counts, f"{model_folder}/tags")
    word_counts = word_tags.groupBy("word").agg(F.count("*").alias("titles"))
    pair_counts = checkpoint(
        word_tags.select("word", F.explode("tags").alias("tag"))
        .groupBy("word", "tag")
        .agg(F.count("*").alias("together"))
    )
    with_word_counts = lookup_join(
        pair_counts, word_counts, ["word"], spread_by=["tag"]
    )
    counts = lookup_join(
        with_word_counts,
        tag_counts,
        ["tag"],
        spread_by=["word"],
        hot=HotKeys.of(pair_counts, ["tag"]),
    )
    expected_count = F.col("titles") * (F.col("uses") / max(tagged.count(), 1))
    weight = (F.col("together") - expected_count) / (F.col("titles") + smoothing)
    counts.select("word", "tag", weight.alias("weight")).write.parquet(
        f"{model_folder}/weights"
    )


def suggest(questions: DataFrame, model_folder: str, suggestions: int = 3) -> DataFrame:
    """Score each ``title`` with a saved model and return the top tags per ``post_id``, ranked by ``position``.

    Falls back to the most used tags when a title's words yield too few candidates.
    """
    spark = questions.sparkSession
    weights = spark.read.schema("word STRING, tag STRING, weight DOUBLE").parquet(
        f"{model_folder}/weights"
    )
    # Append an empty-string sentinel to every title. It joins to the most used tags with a null weight.
    fallback_tags = _get_most_used_tags(spark, model_folder, suggestions).withColumn(
        "word", F.lit("")
    )
    words = F.explode(F.array_append(F.array_distinct(tokenize_title()), "")).alias(
        "word"
    )
    # Repartition by question before the join to avoid shuffling the much larger candidate set.
    title_words = questions.repartition(shuffle_partitions(spark), "post_id").select(
        "post_id", words
    )
    candidates = (
        adaptive_lookup_join(
            title_words,
            union_tables([weights, fallback_tags]),
            ["word"],
            spread_by=["post_id"],
        )
        .groupBy("post_id", "tag")
        .agg(or_zero(exact_sum("weight")).alias("weight"), F.max("uses").alias("uses"))
    )
    top_tags = top_k_per_group(
        candidates, suggestions, ["post_id"], [F.desc("weight"), F.desc("uses"), "tag"]
    )
    return top_tags.select("post_id", "position", "tag")


def _get_most_used_tags(spark: SparkSession, model_folder: str, k: int) -> DataFrame:
    tag_counts = spark.read.schema("tag STRING, uses BIGINT").parquet(
        f"{model_folder}/tags"
    )
    return top_k(tag_counts, k, [F.desc("uses")])
