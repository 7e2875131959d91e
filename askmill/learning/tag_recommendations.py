"""Recommend new tags to answerers based on co-occurrence with the tags they have answered in."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName
from askmill.functions.posts import parse_tags
from askmill.learning.common import (
    FIRST_HELD_OUT_YEAR,
    ModelResult,
    exact_sum,
    save_report,
)
from askmill.operators.joins import lookup_join, adaptive_lookup_join, with_group_totals
from askmill.operators.ranking import top_k_per_group
from askmill.operators.reshape import union_tables
from askmill.operators.running import with_row_number
from askmill.plans import steps
from askmill.session import shuffle_partitions
from askmill.workspace import checkpoint, materialize_to_parquet

_USER_TAG_KEY = ["user_id", "tag"]


def recommend_tags_to_answerers(
    posts: DataFrame,
    folder: str,
    *,
    recommendations: int = 5,
    held_out_from: int = FIRST_HELD_OUT_YEAR,
) -> ModelResult:
    """Write the top new tags for each answerer in the training period, ranked by ``position``.

    Evaluation covers users who answer in a tag that is new to them during the held-out period. A user
    is a hit if any such tag was recommended. The report compares the hit rate with a popularity baseline.
    """
    answers = checkpoint(get_tagged_answers(posts))
    is_held_out = F.col("year") >= held_out_from
    train_answers = answers.filter(~is_held_out)
    test_answers = answers.filter(is_held_out)
    user_tags = checkpoint(count_answers_per_tag(train_answers))
    popular_tags = checkpoint(recommend_popular_tags(user_tags, recommendations))
    ranked_tags = recommend_tags_by_affinity(
        user_tags, compute_tag_affinities(train_answers), popular_tags, recommendations
    )
    recommended = materialize_to_parquet(ranked_tags, f"{folder}/recommendations")

    recs_by_metric = {
        "hit_share": recommended,
        "hit_share_of_most_popular": popular_tags,
    }
    return save_report(
        recommended,
        _compute_hit_rates(
            recs_by_metric, user_tags, count_answers_per_tag(test_answers)
        ),
        folder,
    )


def get_tagged_answers(posts: DataFrame) -> DataFrame:
    """Return each dated answer's ``user_id`` and ``year`` with its question's ``post_id`` and ``tags``."""
    answers = steps.select_answers(posts).select(
        "post_id",
        "answer_id",
        F.col("owner_user_id").alias("user_id"),
        F.year("creation_date").alias("year"),
    )
    questions = steps.select_questions(posts).select(
        "post_id", parse_tags().alias("tags")
    )
    return lookup_join(
        answers.dropna(), questions, ["post_id"], spread_by=["answer_id"]
    ).drop("answer_id")


def count_answers_per_tag(answers: DataFrame) -> DataFrame:
    """Count ``answers`` per ``user_id`` and ``tag``."""
    exploded = answers.select("user_id", F.explode("tags").alias("tag"))
    return exploded.groupBy("user_id", "tag").agg(F.count("*").alias("answers"))


def recommend_popular_tags(user_tags: DataFrame, k: int) -> DataFrame:
    """Recommend the top ``k`` tags by user count, excluding those each user has already answered in."""
    tag_popularity = user_tags.groupBy("tag").count().orderBy(F.desc("count"), "tag")
    ranked_tags = with_row_number(tag_popularity.select("tag"), "rank")
    # A user has at most n tags to exclude, so only the top n + k tags need to be considered.
    ranks = F.explode(F.sequence(F.lit(1), F.col("count") + k)).alias("rank")
    candidate_ranks = user_tags.groupBy("user_id").count().select("user_id", ranks)
    candidates = adaptive_lookup_join(
        candidate_ranks, ranked_tags, ["rank"], spread_by=["user_id"]
    )
    return _top_tags_per_user(
        candidates.join(user_tags, _USER_TAG_KEY, "anti"), k, ["rank"]
    )


def recommend_tags_by_affinity(
    user_tags: DataFrame, affinities: DataFrame, fallback_tags: DataFrame, k: int
) -> DataFrame:
    """Recommend ``k`` new tags per user by answer-weighted affinity, padded with ``fallback_tags``."""
    # Pair each tag with itself. The null affinity flags candidates the user has already answered in.
    self_pairs = affinities.select("other", F.col("other").alias("tag")).distinct()
    # Repartition by user before the join to avoid shuffling the much larger candidate set.
    partitioned = user_tags.repartition(
        shuffle_partitions(user_tags.sparkSession), "user_id"
    )
    candidates = (
        adaptive_lookup_join(
            partitioned,
            union_tables([affinities, self_pairs]),
            ["tag"],
            spread_by=["user_id"],
        )
        .withColumn("votes", F.col("answers") * F.col("affinity"))
        .groupBy("user_id", F.col("other").alias("tag"))
        .agg(
            exact_sum("votes").alias("votes"),
            F.bool_and(F.isnotnull("votes")).alias("is_new"),
        )
    )
    top_tags = _top_tags_per_user(
        candidates.filter("is_new"), k, [F.desc("votes"), "tag"]
    )
    combined = top_tags.union(
        fallback_tags.withColumn("position", F.col("position") + k)
    )
    return _top_tags_per_user(
        combined.groupBy(*_USER_TAG_KEY).agg(F.min("position").alias("place")),
        k,
        ["place"],
    )


def compute_tag_affinities(answers: DataFrame) -> DataFrame:
    """Compute each ``other`` tag's share of the co-occurrences with ``tag`` on answered questions.

    All tags on a question co-occur, regardless of order. Each distinct tag set is exploded only once.
    """
    tag, other = F.col("tag"), F.col("other")
    tag_sets = (
        answers.select("post_id", F.sort_array("tags").alias("tags"))
        .distinct()
        .groupBy("tags")
        .count()
    )
    pairs = tag_sets.withColumn("tag", F.explode("tags")).withColumn(
        "other", F.explode(F.array_remove("tags", tag))
    )
    pair_counts = checkpoint(
        pairs.groupBy(tag, other).agg(F.sum("count").alias("meetings"))
    )
    with_totals = with_group_totals(
        pair_counts, ["tag"], {"all_meetings": F.sum("meetings")}, spread_by=["other"]
    )
    return with_totals.select(
        tag, other, (F.col("meetings") / F.col("all_meetings")).alias("affinity")
    )


def _top_tags_per_user(
    candidates: DataFrame, k: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_k_per_group(candidates, k, ["user_id"], order_by).select(
        "user_id", "position", "tag"
    )


def _compute_hit_rates(
    recs_by_metric: Mapping[str, DataFrame], train_tags: DataFrame, test_tags: DataFrame
) -> dict:
    """Return the number of ``tested_users`` and the hit rate of each recommendation table."""
    new_user_tags = test_tags.join(train_tags, _USER_TAG_KEY, "anti")
    eval_df = adaptive_lookup_join(
        new_user_tags,
        train_tags.select("tag").distinct(),
        ["tag"],
        spread_by=["user_id"],
    )
    for metric, recs in recs_by_metric.items():
        eval_df = eval_df.join(
            recs.select(*_USER_TAG_KEY, F.lit(1).alias(metric)), _USER_TAG_KEY, "left"
        ).fillna(0, [metric])
    user_hits = eval_df.groupBy("user_id").agg(
        *(F.max(metric).alias(metric) for metric in recs_by_metric)
    )
    metrics = user_hits.join(train_tags.select("user_id").distinct(), "user_id").agg(
        F.count("*").alias("tested_users"),
        *(F.avg(metric).alias(metric) for metric in recs_by_metric),
    )
    return metrics.collect()[0].asDict()
