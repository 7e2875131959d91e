"""Job entry points that train models on a folder of tables and save them to ``target`` or a new folder."""

from pyspark.sql import DataFrame, SparkSession

from askmill.learning import (
    closing,
    segments,
    tag_recommendations,
    tag_suggestions,
    topics,
    views,
)
from askmill.learning.common import HASH_WIDTH
from askmill.sources.site import Site
from askmill.workspace import make_unique_path


def estimate_question_views(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Estimate views for questions from 2022 onwards and for those without a view count."""
    target = target or make_unique_path(spark, "views_model")
    return views.estimate_question_views(Site(spark, folder).posts, target).rows


def predict_question_closed(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    *,
    hash_width: int = HASH_WIDTH
) -> DataFrame:
    """Predict the probability of closure for each question from 2022 onwards, for moderator triage."""
    site = Site(spark, folder)
    target = target or make_unique_path(spark, "closing_model")
    return closing.predict_question_closed(
        site.posts, site.users, target, hash_width=hash_width
    ).rows


def suggest_question_tags(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Suggest three tags for each question from 2022 onwards, using only its title."""
    target = target or make_unique_path(spark, "tag_model")
    return tag_suggestions.suggest_question_tags(Site(spark, folder).posts, target).rows


def recommend_tags_to_answerers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Recommend five new tags to each user who answered before 2022."""
    target = target or make_unique_path(spark, "tag_recommendations")
    return tag_recommendations.recommend_tags_to_answerers(
        Site(spark, folder).posts, target
    ).rows


def user_segments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Assign every user to one of five activity segments."""
    site = Site(spark, folder)
    target = target or make_unique_path(spark, "user_segments")
    return segments.user_segments(
        site.users, site.posts, site.comments, site.badges, target
    ).rows


def title_topics(
    spark: SparkSession, folder: str, *, hash_width: int = HASH_WIDTH
) -> DataFrame:
    """Extract topics from question titles, with each topic's share before, during and after 2019 to 2021."""
    return topics.title_topics(Site(spark, folder).posts, hash_width=hash_width)
