"""Approximate quantiles of question views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.plans.steps import select_dated_questions

QUANTILES = {"p50_views": 0.5, "p90_views": 0.9, "p99_views": 0.99}


def view_quantiles(posts: DataFrame, *, sketch_size: int = 16_384) -> DataFrame:
    """Estimate the p50, p90 and p99 of question views per year, with the exact count and maximum.

    The KLL sketch stores 64-bit integers, so each estimate is a value from the input. The
    normalized rank error is within about ``3 / sketch_size`` with 99% confidence.
    """
    sketch = F.kll_sketch_agg_bigint("view_count", sketch_size)
    estimates = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(QUANTILES.values()))
    )
    return (
        select_dated_questions(posts)
        .filter(F.isnotnull("view_count"))
        .groupBy("year")
        .agg(
            F.count("*").alias("questions"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("view_count").alias("max_views"),
        )
    )
