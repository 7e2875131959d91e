"""Cluster users by their question, answer, comment and badge counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.posts import is_answer, is_question
from askmill.learning.common import ModelResult, save_report
from askmill.session import run_concurrently
from askmill.workspace import checkpoint

ACTIVITY_COLUMNS = ("questions", "answers", "comment_rows", "badges")

# Effectively unlimited: every iteration lowers the cost, so the k-means centroids always converge.
_MAX_ITERATIONS = 2**31 - 1


def user_segments(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    badges: DataFrame,
    folder: str,
    *,
    num_segments: int = 5,
    num_runs: int = 3,
    seed: int = 0,
) -> ModelResult:
    """Assign each user a ``segment`` by k-means on ln(1 + count), and save each segment's centroid and size.

    Many users have identical counts, so k-means runs on the distinct points weighted by user count.
    This has the same optimum and is much cheaper. The best of ``num_runs`` random initialisations is used.
    """
    activity = checkpoint(count_user_activity(users, posts, comments, badges))
    distinct_activity = activity.groupBy(*ACTIVITY_COLUMNS).agg(
        F.count("*").alias("users")
    )
    points = checkpoint(
        distinct_activity.sortWithinPartitions(*ACTIVITY_COLUMNS).withColumn(
            "features", _feature_vector()
        )
    )
    num_points = points.count()

    def fit_kmeans(run_index: int) -> KMeansModel:
        return KMeans(
            k=min(num_segments, num_points),
            # Sampling from distinct points gives k different centroids, even when there are few points.
            initMode="random",
            weightCol="users",
            predictionCol="segment",
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
            seed=seed + run_index,
        ).fit(points)

    if num_points < 2:
        segmented = activity.withColumn("segment", F.lit(0))
        training_cost = 0.0
    else:
        models = run_concurrently(users.sparkSession, fit_kmeans, range(num_runs))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        segmented = best_model.transform(
            activity.withColumn("features", _feature_vector())
        ).drop("features")
        training_cost = best_model.summary.trainingCost

    centroid = F.array(*(F.avg(F.log1p(name)) for name in ACTIVITY_COLUMNS))
    centroids = segmented.groupBy("segment").agg(
        centroid.alias("centre"), F.count("*").alias("users")
    )
    centroids.write.parquet(f"{folder}/centres")
    return save_report(segmented, {"squared_distances": training_cost}, folder)


def count_user_activity(
    users: DataFrame, posts: DataFrame, comments: DataFrame, badges: DataFrame
) -> DataFrame:
    """Count questions, answers, comment rows and badge rows for every ``user_id``, defaulting to 0."""
    post_counts = posts.groupBy(F.col("owner_user_id").alias("user_id")).agg(
        F.count_if(is_question()).alias("questions"),
        F.count_if(is_answer()).alias("answers"),
    )
    return (
        users.select(F.col("id").alias("user_id"))
        .join(post_counts, "user_id", "left")
        .join(
            comments.groupBy("user_id").agg(F.count("*").alias("comment_rows")),
            "user_id",
            "left",
        )
        .join(
            badges.groupBy("user_id").agg(F.count("*").alias("badges")),
            "user_id",
            "left",
        )
        .fillna(0, ACTIVITY_COLUMNS)
    )


def _feature_vector() -> Column:
    return array_to_vector(F.array(*map(F.log1p, ACTIVITY_COLUMNS)))
