"""Sessionisation by inactivity gap that scales to any number of events per key.

Events are pre-aggregated to one span per key and time bucket. Buckets are as wide as the gap, so a
key's events in one bucket always share a session, and each key has at most one row per bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.dates import seconds_interval, seconds_between

START, END = "session_start", "session_end"


def aggregate_spans_by_time_bucket(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Compute the first and last event times and the given aggregates per key and time bucket."""
    seconds_since_year_one = seconds_between(
        F.lit("0001-01-01").cast("timestamp_ntz"), time_col
    )
    return (
        events.groupBy(
            key, F.floor(seconds_since_year_one / gap_seconds).alias("_slot")
        )
        .agg(
            F.min(time_col).alias(START),
            F.max(time_col).alias(END),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge a key's spans that overlap or are at most ``gap_seconds`` apart, summing ``sum_cols``.

    Sessions are spans themselves, so earlier results can be merged with the spans of new events.
    """
    window = Window.partitionBy(key).orderBy(START, END)
    max_previous_end = F.max(END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = F.count_if("_opens").over(window)
    return (
        spans.withColumn(
            "_opens", F.col(START) > max_previous_end + seconds_interval(gap_seconds)
        )
        .withColumn("_session", session_id)
        .groupBy(key, "_session")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias(END),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_session")
    )
