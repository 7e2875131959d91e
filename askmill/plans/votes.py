"""Reports about votes.

Votes can be heavily skewed toward a single post, so they are always aggregated before any join or
window. This leaves at most one row per post and calendar day.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.functions.dates import to_day, month_index
from askmill.functions.periods import (
    COVID_PERIODS,
    PERIOD_NAMES,
    UNDATED,
    Periods,
    span_label,
)
from askmill.functions.votes import DOWN, SELECTED_VOTE_TYPES, UP
from askmill.operators.ranking import best_by
from askmill.operators.reshape import fan_out, pivot_counts, with_group_share
from askmill.plans import steps

# Inclusive upper bound of each age bucket, in days. Greater ages are labeled "older".
AGE_BUCKETS = {"negative": -1, "same_day": 0, "week": 7, "month": 30, "year": 365}


def stacked_period_votes(
    votes: DataFrame,
    *,
    vote_types: Sequence[int] = SELECTED_VOTE_TYPES,
    periods: Periods = COVID_PERIODS,
) -> DataFrame:
    """Return one row per post and period, with the count in that period's column and 0 in the others.

    This is equivalent to a union of the three per-period tables, but needs one scan instead of three.
    """
    period_columns = [
        F.when(F.col("period") == period, F.col("votes")).otherwise(0).alias(name)
        for period, name in steps.PERIOD_VOTE_COLUMNS.items()
    ]
    counts = steps.count_votes_per_post_and_period(votes, vote_types, periods)
    return counts.select("post_id", "period", *period_columns, "votes")


def custom_period_votes(
    votes: DataFrame, vote_types: Sequence[int], start: datetime, end: datetime
) -> DataFrame:
    """Count votes per post and type before, during and after ``[start, end)``, and undated votes separately."""
    return pivot_counts(
        steps.filter_post_votes(votes, vote_types),
        ["post_id", "vote_type_id"],
        span_label("creation_date", start, end),
        {label: f"{label}_votes" for label in (*PERIOD_NAMES, UNDATED)},
        total="votes",
    )


def vote_type_cube(
    votes: DataFrame, posts: DataFrame, *, periods: Periods = COVID_PERIODS
) -> DataFrame:
    """Count votes and distinct voted posts by period, vote type and post type, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for period, 2 for vote type and 1 for
    post type. A plain cube with a distinct count would shuffle eight copies of the data. Instead,
    per-post subtotals reuse the join's partitioning, which makes the distinct post counts additive.
    """
    period_names = [*PERIOD_NAMES, "all_periods"]
    period_label = periods.label("creation_date")
    period_columns = {period: period for period in PERIOD_NAMES}
    counts = pivot_counts(
        votes,
        ["post_id", "vote_type_id"],
        period_label,
        period_columns,
        total="all_periods",
    )
    with_post_type = counts.join(
        posts.select(F.col("id").alias("post_id"), "post_type_id"), "post_id", "left"
    )

    group_keys = ["over_types", "vote_type_id"]
    per_post = (
        with_post_type.withColumn("over_types", F.explode(F.lit([0, 1])))
        .withColumn(
            "vote_type_id", F.when(F.col("over_types") == 0, F.col("vote_type_id"))
        )
        .groupBy("post_id", "post_type_id", *group_keys)
        .agg(*(F.sum(period).alias(period) for period in period_names))
    )
    totals = per_post.groupingSets(
        [group_keys, [*group_keys, "post_type_id"]], *group_keys, "post_type_id"
    ).agg(
        (2 * F.col("over_types") + F.grouping("post_type_id")).alias("level"),
        *(F.sum(period).alias(f"{period}_votes") for period in period_names),
        *(
            F.count(F.when(F.col(period) > 0, F.col("post_id"))).alias(
                f"{period}_posts"
            )
            for period in period_names
        ),
    )
    unpivoted_periods = fan_out(
        {
            "rolled_up": F.col("level") + (0 if period in PERIOD_NAMES else 4),
            "period": F.lit(period_columns.get(period)).cast("string"),
            "votes": F.col(f"{period}_votes"),
            "voted_posts": F.col(f"{period}_posts"),
        }
        for period in period_names
    )
    return (
        totals.select("vote_type_id", "post_type_id", unpivoted_periods)
        .filter(F.col("votes") > 0)
        .select(
            "rolled_up",
            "period",
            "vote_type_id",
            "post_type_id",
            "votes",
            "voted_posts",
        )
    )


def vote_age_histogram(
    votes: DataFrame,
    posts: DataFrame,
    *,
    vote_types: Sequence[int] = SELECTED_VOTE_TYPES,
    periods: Periods = COVID_PERIODS,
) -> DataFrame:
    """Count votes of the given types per period, bucketed by post age in calendar days at vote time."""
    daily_counts = (
        steps.filter_post_votes(votes, vote_types)
        .groupBy(F.col("post_id").alias("id"), to_day("creation_date").alias("day"))
        .agg(F.count("*").alias("votes"))
    )
    age = F.datediff("day", to_day("creation_date"))
    age_bucket = F.when(age.isNull(), "unknown")
    for name, max_age in AGE_BUCKETS.items():
        age_bucket = age_bucket.when(age <= max_age, name)
    counts = (
        daily_counts.join(posts, "id")
        .groupBy(
            periods.label("day").alias("period"),
            age_bucket.otherwise("older").alias("age_band"),
        )
        .agg(F.sum("votes").alias("votes"))
    )
    return with_group_share(counts, ["period"], "votes", "period_votes").drop(
        "period_votes"
    )


def post_score_timeline(votes: DataFrame) -> DataFrame:
    """Return each post's daily upvotes, downvotes and running score, after deduplicating votes."""
    daily_counts = pivot_counts(
        steps.get_deduplicated_dated_votes(votes, (UP, DOWN), "vote_type_id"),
        ["post_id", "day"],
        F.col("vote_type_id"),
        {UP: "up_votes", DOWN: "down_votes"},
    )
    cumulative_window = (
        Window.partitionBy("post_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    net_votes = F.col("up_votes") - F.col("down_votes")
    return daily_counts.withColumn(
        "running_score", F.sum(net_votes).over(cumulative_window)
    )


def peak_vote_weeks(
    votes: DataFrame, *, vote_types: Sequence[int] = SELECTED_VOTE_TYPES, days: int = 7
) -> DataFrame:
    """Find each post's ``days``-day window with the most votes of the given types, the earliest on a tie."""
    unique_votes = steps.get_deduplicated_dated_votes(votes, vote_types)
    daily_counts = unique_votes.groupBy("post_id", "day").agg(
        F.count("*").alias("votes")
    )
    rolling_window = (
        Window.partitionBy("post_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        daily_counts.withColumn("recent_votes", F.sum("votes").over(rolling_window))
        .groupBy("post_id")
        .agg(
            best_by("day", "recent_votes").alias("peak_end"),
            F.max("recent_votes").alias("peak_votes"),
            F.sum("votes").alias("total_votes"),
        )
    )


def vote_trend_baseline(
    votes: DataFrame, *, first_year: int = 2019, last_year: int = 2022
) -> DataFrame:
    """Compare each vote type's monthly counts in the given years with its earlier linear trend.

    The trend is fitted by least squares to the months from the type's first vote up to
    ``first_year``, and requires at least two months. Empty months add nothing to the sums in the
    closed-form solution, so they are never generated and the votes are scanned once.
    """
    first_month = F.lit(date(first_year, 1, 1))
    num_months = 12 * (last_year - first_year + 1)
    # Month offsets are relative to January of first_year, so the fitted months have negative offsets.
    offset, count = F.col("offset"), F.col("count")
    per_type = (
        votes.filter(
            F.isnotnull("vote_type_id") & (F.year("creation_date") <= last_year)
        )
        .withColumn("offset", month_index("creation_date") - month_index(first_month))
        .groupBy("vote_type_id", "offset")
        .count()
        .groupBy("vote_type_id")
        .agg(
            (-F.min(offset)).cast("double").alias("fitted_months"),
            F.sum(F.when(offset < 0, count)).alias("sum_y"),
            F.sum(F.when(offset < 0, count * offset)).alias("sum_xy"),
            F.map_from_entries(
                F.collect_list(F.when(offset >= 0, F.struct(offset, count)))
            ).alias("actual"),
        )
    )
    n = F.col("fitted_months")
    mean_x = -(n + 1) / 2
    slope = (F.col("sum_xy") - mean_x * F.col("sum_y")) / (n * (n * n - 1) / 12)
    return (
        per_type.filter(n >= 2)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(num_months - 1))))
        .select(
            "vote_type_id",
            F.add_months(first_month, offset).alias("month"),
            or_zero(F.try_element_at("actual", offset)).alias("actual_votes"),
            (F.col("sum_y") / n + slope * (offset - mean_x)).alias("expected_votes"),
        )
    )
