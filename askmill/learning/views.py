"""Estimate a question's view count from its other engagement signals."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.dates import month_index
from askmill.functions.posts import parse_tags
from askmill.learning.common import FIRST_HELD_OUT_YEAR, ModelResult, save_report
from askmill.plans.steps import select_questions


def estimate_question_views(
    posts: DataFrame, folder: str, *, held_out_from: int = FIRST_HELD_OUT_YEAR
) -> ModelResult:
    """Estimate views for held-out questions and questions with a null view count.

    Fits a ridge regression on ln(1 + views). There are few enough features to solve the normal
    equations in one pass. The report compares held-out RMSE with a baseline that predicts the mean.
    """
    features = _build_features(held_out_from)
    log_views = F.when(F.col("view_count") >= 0, F.log1p("view_count"))
    questions = select_questions(posts).withColumns({**features, "label": log_views})
    year = F.year("creation_date")
    train_df = questions.filter((year < held_out_from) & F.isnotnull("label"))
    scoring_df = questions.filter((year >= held_out_from) | F.isnull("view_count"))

    mean_label, min_label, max_label = train_df.agg(
        F.avg("label"), F.min("label"), F.max("label")
    ).collect()[0]
    if min_label == max_label:
        predictions = scoring_df.withColumn("guess", F.lit(mean_label or 0.0))
    else:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LinearRegression(solver="normal", regParam=1e-3),
        ]
        # Linear predictions are unbounded, so clip them to the range of the training labels.
        clipped = F.greatest(
            F.lit(min_label), F.least(F.lit(max_label), F.col("prediction"))
        )
        predictions = (
            Pipeline(stages=stages)
            .fit(train_df)
            .transform(scoring_df)
            .withColumn("guess", clipped)
        )

    metrics = predictions.agg(
        F.count("label").alias("held_out_questions"),
        _root_mean_square(F.col("label") - F.col("guess")).alias("error"),
        _root_mean_square(F.col("label") - (mean_label or 0.0)).alias("error_of_mean"),
    )
    estimates = predictions.select(
        "post_id", "view_count", F.expm1("guess").alias("estimated_views")
    )
    return save_report(estimates, metrics.collect()[0].asDict(), folder)


def _build_features(held_out_from: int) -> dict[str, Column]:
    """Build feature columns without using the view count. Nulls are imputed as 0 and flagged by indicators."""
    score = F.col("score").cast("double")
    zero = F.lit(0)
    log_positive_score = F.log1p(F.greatest(score, zero))
    features = {
        "praise": log_positive_score,
        "praise_squared": log_positive_score * log_positive_score,
        "blame": F.log1p(F.greatest(-score, zero)),
        "lacks_score": score.isNull(),
        "comments": F.log1p(F.greatest(F.col("comment_count"), zero)),
        "lacks_comments": F.isnull("comment_count"),
        "years_before": held_out_from - month_index("creation_date") / 12,
        "lacks_date": F.isnull("creation_date"),
        "has_accepted": F.isnotnull("accepted_answer_id"),
        "is_closed": F.isnotnull("closed_date"),
        "tag_count": F.log1p(F.size(parse_tags())),
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def _root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))
