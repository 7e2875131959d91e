"""Badge reports. Windows partitioned by year run over per-badge aggregates, never raw award rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.dates import SECONDS_PER_DAY, seconds_interval
from askmill.operators.ranking import filter_group_max
from askmill.operators.reshape import fan_out, union_tables, with_group_share
from askmill.operators.running import with_running_totals
from askmill.plans import steps


def badge_share_per_year(badges: DataFrame) -> DataFrame:
    """Return each badge's award count per year and its share of that year's total."""
    return with_group_share(
        steps.count_badges_per_year(badges), ["year"], "awards", "year_awards"
    )


def top_badges_with_ties(badges: DataFrame) -> DataFrame:
    """Return the most awarded badges per year, including ties, with the number of tied names."""
    top_badges = filter_group_max(badge_share_per_year(badges), ["year"], "awards")
    tie_count = F.count("*").over(Window.partitionBy("year"))
    return top_badges.select(
        "year", "name", "awards", "share", tie_count.alias("tied_names")
    )


def badge_rank_changes(badges: DataFrame) -> DataFrame:
    """Return each named badge's rank per year and its year-over-year rank change."""
    rank_window = Window.partitionBy("year").orderBy(F.desc("awards"))
    history_window = Window.partitionBy("name").orderBy("year")
    is_consecutive_year = F.lag("year").over(history_window) == F.col("year") - 1
    return (
        steps.count_badges_per_year(badges.filter(F.isnotnull("name")))
        .withColumn("year_rank", F.rank().over(rank_window))
        .withColumn(
            "previous_rank",
            F.when(is_consecutive_year, F.lag("year_rank").over(history_window)),
        )
        .withColumn("places_gained", F.col("previous_rank") - F.col("year_rank"))
    )


def posting_around_badges(
    badges: DataFrame, posts: DataFrame, *, days: int = 30
) -> DataFrame:
    """Count, per badge, its recipients' posts in the ``days`` before and after each award.

    Avoids joining awards to posts, which would be quadratic for a very active user. Instead, each
    post emits three deltas on its owner's timeline: it enters the ``after`` count, moves to
    ``before``, and expires. Each award takes both counts from the running totals at its timestamp.
    """
    interval = seconds_interval(days * SECONDS_PER_DAY)
    posted_at = F.col("creation_date")
    post_deltas = posts.dropna(subset=["owner_user_id", "creation_date"]).select(
        "id",
        F.col("owner_user_id").alias("user_id"),
        F.lit(True).alias("is_step"),
        fan_out(
            {"time": time, "before_step": F.lit(before), "after_step": F.lit(after)}
            for time, before, after in [
                (posted_at - interval, 0, 1),
                (posted_at, 1, -1),
                (posted_at + interval, -1, 0),
            ]
        ),
    )
    awards = steps.deduplicate_events(
        badges.dropna(subset=["user_id", "date"]),
        "user_id",
        F.col("date").alias("time"),
        "name",
    ).withColumn("is_step", F.lit(False))

    # Each user's deltas sum to zero, so the running totals need no reset between users. Awards sort
    # first on equal timestamps, because a delta applies only to strictly later awards.
    timeline = with_running_totals(
        union_tables([post_deltas, awards]),
        ["user_id", "time", "is_step", "id"],
        sums={"before": "before_step", "after": "after_step"},
    )
    return (
        timeline.filter(~F.col("is_step"))
        .groupBy("name")
        .agg(
            F.count("*").alias("awards"),
            F.sum("before").alias("posts_before"),
            F.sum("after").alias("posts_after"),
            F.count_if(F.col("after") > F.col("before")).alias("awards_with_rise"),
        )
    )
