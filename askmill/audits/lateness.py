"""Audit of late-arriving votes, used to decide when a period's counts can be finalised."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.dates import to_day, month_start

# Maps each output column to the lateness in days that a vote must exceed to be counted.
LATENESS_THRESHOLD_DAYS = {"late_over_week": 7, "late_over_month": 30}


def late_vote_audit(votes: DataFrame) -> DataFrame:
    """Return the distinct vote count, late vote counts and maximum lateness per creation month.

    Ids define arrival order. A vote's lateness is the number of days from its creation date to the
    latest creation date seen when it arrived. This needs no global sort of the votes: a vote is more
    than n days late if and only if its id exceeds the minimum id of some day more than n days later.
    """
    dated_votes = votes.filter(F.isnotnull("creation_date")).select(
        "id", to_day("creation_date").alias("day")
    )
    return (
        dated_votes.distinct()
        .join(F.broadcast(_build_arrival_calendar(dated_votes)), "day")
        .groupBy(month_start("day").alias("month"))
        .agg(
            F.count("*").alias("votes"),
            *(
                F.count_if(F.col("id") > F.col(name)).alias(name)
                for name in LATENESS_THRESHOLD_DAYS
            ),
            F.max("days_late").alias("max_days_late"),
        )
    )


def _build_arrival_calendar(dated_votes: DataFrame) -> DataFrame:
    """Return each day's maximum ``days_late`` and, per threshold, the id above which votes are late.

    The windows process at most two rows per day, which keeps them and the broadcast result small.
    """
    daily_id_bounds = dated_votes.groupBy("day").agg(
        F.array(F.min("id"), F.max("id")).alias("ids")
    )
    running_max_day = F.max("day").over(Window.orderBy("id"))
    daily_lateness = (
        daily_id_bounds.select("day", F.explode("ids").alias("id"))
        .withColumn("days_late", F.datediff(running_max_day, "day"))
        .groupBy("day")
        .agg(F.min("id").alias("first_id"), F.max("days_late").alias("days_late"))
    )
    day_desc_window = Window.orderBy(F.unix_date("day").desc())
    return daily_lateness.withColumns(
        {
            name: F.min("first_id").over(
                day_desc_window.rangeBetween(
                    Window.unboundedPreceding, -(threshold + 1)
                )
            )
            for name, threshold in LATENESS_THRESHOLD_DAYS.items()
        }
    )
