"""Approximate statistics on voted posts, computed without keeping a row per post."""

from collections.abc import Sequence
from itertools import combinations
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.periods import COVID_PERIODS, PERIOD_NAMES, Periods
from askmill.functions.votes import SELECTED_VOTE_TYPES
from askmill.operators.reshape import fan_out
from askmill.plans.steps import filter_post_votes

# 2^16 retained hashes: exact up to 65,536 posts, with a standard error of 0.4% above that.
OVERLAP_PRECISION = 16


def most_voted_posts(votes: DataFrame, *, share: float = 0.002) -> DataFrame:
    """Find posts with at least ``share`` of a year's votes (heavy hitters) using a frequent-items sketch.

    Tracking ``16 / share`` items keeps each count's error below ``share / 4`` of the year's votes. A
    threshold of ``0.75 * share`` therefore keeps all posts that reach ``share`` and none below ``share / 2``.
    """
    threshold = 0.75 * share
    # At most 2 / share posts can each have share / 2 of the votes.
    candidates = F.call_function(
        "approx_top_k",
        F.col("post_id"),
        F.lit(ceil(2 / share)),
        F.lit(ceil(16 / share)),
    )
    return (
        votes.dropna(subset=["post_id", "creation_date"])
        .groupBy(F.year("creation_date").alias("year"))
        .agg(candidates.alias("candidates"), F.count("*").alias("year_votes"))
        .select(
            "year",
            F.inline("candidates").alias("post_id", "estimated_votes"),
            "year_votes",
        )
        .filter(F.col("estimated_votes") >= threshold * F.col("year_votes"))
    )


def period_overlap(
    votes: DataFrame,
    *,
    vote_types: Sequence[int] = SELECTED_VOTE_TYPES,
    periods: Periods = COVID_PERIODS,
) -> DataFrame:
    """For each pair of periods, estimate distinct voted posts in each, their union and their intersection.

    Theta sketches can be intersected, so the overlap is estimated directly and is never negative.
    """
    labeled_votes = filter_post_votes(votes, vote_types).withColumn(
        "period", periods.label("creation_date")
    )
    sketches = labeled_votes.agg(
        *(
            F.theta_sketch_agg(
                F.when(F.col("period") == period, F.col("post_id")), OVERLAP_PRECISION
            ).alias(period)
            for period in PERIOD_NAMES
        )
    )
    return sketches.select(
        fan_out(
            {
                "period_a": F.lit(a),
                "period_b": F.lit(b),
                "posts_a": F.theta_sketch_estimate(a),
                "posts_b": F.theta_sketch_estimate(b),
                "posts_either": F.theta_sketch_estimate(
                    F.theta_union(a, b, OVERLAP_PRECISION)
                ),
                "posts_both": F.theta_sketch_estimate(F.theta_intersection(a, b)),
            }
            for a, b in combinations(PERIOD_NAMES, 2)
        )
    )
