"""Predict which new questions will be closed, using features available when they are asked."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.posts import parse_tags, tokenize_title
from askmill.learning.common import (
    FIRST_HELD_OUT_YEAR,
    HASH_WIDTH,
    ModelResult,
    save_report,
)
from askmill.plans import steps
from askmill.workspace import checkpoint


def predict_question_closed(
    posts: DataFrame,
    users: DataFrame,
    folder: str,
    *,
    held_out_from: int = FIRST_HELD_OUT_YEAR,
    hash_width: int = HASH_WIDTH,
) -> ModelResult:
    """Train and save a model, then predict ``closing_chance`` for each held-out question.

    The report includes the area under the ROC curve (AUC) on the held-out set.
    """
    questions = checkpoint(build_question_features(posts, users))
    model_path = f"{folder}/model"
    train(questions.filter(F.col("year") < held_out_from), buckets=hash_width).save(
        model_path
    )
    predictions = score(questions.filter(F.col("year") >= held_out_from), model_path)

    num_held_out, num_closed = predictions.agg(
        F.count("*"), F.count_if("was_closed")
    ).collect()[0]
    auc = None
    if 0 < num_closed < num_held_out:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="closing_chance", numBins=0
        )
        auc = evaluator.evaluate(
            predictions.withColumn("label", F.col("was_closed").cast("double"))
        )
    return save_report(
        predictions,
        {"held_out_questions": num_held_out, "area_under_curve": auc},
        folder,
    )


def build_question_features(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Build ``terms`` for every dated question from its title tokens, tags and owner reputation.

    Reputation is encoded as cumulative bins, with one term for each power of e it reaches, so it needs
    no scaling and can have a non-linear effect.
    """
    questions = steps.with_owners(
        steps.select_dated_questions(posts),
        users,
        "reputation",
        how="left",
        hot=steps.find_hot_owner_keys(posts),
    )
    log_reputation = F.floor(F.log1p(F.greatest("reputation", F.lit(0))))
    reputation_bins = F.sequence(
        F.lit(0), F.when(F.isnull("reputation"), 0).otherwise(log_reputation + 1)
    )
    terms = F.concat(
        tokenize_title(),
        F.transform(parse_tags(), lambda tag: F.concat(F.lit("tag:"), tag)),
        F.transform(
            reputation_bins, lambda bin_index: F.concat(F.lit("standing:"), bin_index)
        ),
    )
    was_closed = F.isnotnull("closed_date").alias("was_closed")
    return questions.select("post_id", "year", was_closed, terms.alias("terms"))


def train(
    features: DataFrame, *, buckets: int = HASH_WIDTH, l2_penalty: float = 10.0
) -> LogisticRegressionModel:
    """Fit a logistic regression. Feature hashing keeps the model size independent of the vocabulary.

    ``l2_penalty`` is divided by the number of examples, so regularisation weakens as the training set grows.
    """
    # Add one empty example per class so that fitting works even if the training data lacks a class.
    placeholders = features.sparkSession.range(0, 2, numPartitions=1).withColumn(
        "terms", F.array()
    )
    examples = features.select(
        F.col("was_closed").cast("double").alias("label"), "terms"
    ).union(placeholders)
    estimator = LogisticRegression(
        regParam=l2_penalty / examples.count(), standardization=False, tol=1e-3
    )
    return estimator.fit(_hash_features(examples, buckets))


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Predict ``closing_chance`` for the output of ``build_question_features`` using a saved model."""
    model = LogisticRegressionModel.load(model_path)
    probability = vector_to_array(F.col("probability"))[1].alias("closing_chance")
    return model.transform(_hash_features(features, model.numFeatures)).select(
        "post_id", "was_closed", probability
    )


def _hash_features(features: DataFrame, buckets: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=buckets, binary=True
    )
    return hashing_tf.transform(features)
