"""Estimate distinct active users over any range of months from stored monthly HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.functions.dates import format_day, month_start, format_year
from askmill.operators.reshape import union_tables
from askmill.plans.steps import get_user_actions
from askmill.workspace import materialize_to_parquet

# 2^15 registers: at most 32 KiB per sketch, with a standard error under 0.6%.
PRECISION = 15


def store_monthly_summaries(
    posts: DataFrame, comments: DataFrame, folder: str
) -> DataFrame:
    """Write each month's exact ``actions`` count and ``users`` sketch to a new Parquet folder."""
    summaries = (
        get_user_actions(posts, comments)
        .groupBy(month_start("creation_date").alias("month"))
        .agg(
            F.count("*").alias("actions"),
            F.hll_sketch_agg("user_id", PRECISION).alias("users"),
        )
    )
    return materialize_to_parquet(summaries, folder)


def active_users(summaries: DataFrame) -> DataFrame:
    """Roll up the summaries into action counts and estimated distinct users by month, year and overall."""
    aggregations = [
        or_zero(F.sum("actions")).alias("actions"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
    ]
    by_grain = {
        "month": summaries.groupBy(
            F.left(format_day("month"), F.lit(7)).alias("span")
        ).agg(*aggregations),
        "year": summaries.groupBy(format_year(F.year("month")).alias("span")).agg(
            *aggregations
        ),
        "all": summaries.agg(F.lit("all").alias("span"), *aggregations),
    }
    return union_tables(
        df.select(F.lit(grain).alias("grain"), "*") for grain, df in by_grain.items()
    )
