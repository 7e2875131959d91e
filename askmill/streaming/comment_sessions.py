"""Streaming sessionization of each user's comments, with support for arbitrarily late data.

Spark's session windows either close sessions at a watermark or emit all of them in every batch.
Here, each batch rewrites only the stored sessions that its comments could affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askmill.functions.dates import seconds_interval
from askmill.operators.sessions import (
    END,
    START,
    merge_spans,
    aggregate_spans_by_time_bucket,
)
from askmill.sources.store import Store, StoredTable
from askmill.streaming.runner import deduplicate_stream, start_store_sink
from askmill.workspace import checkpoint

SESSIONS = StoredTable(
    "sessions",
    "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ,"
    " comment_rows BIGINT, total_score BIGINT",
    key=["user_id", START],
)


def start(
    comments: DataFrame,
    folder: str,
    *,
    gap_seconds: int = 1_800,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and sessionize comments. A gap longer than ``gap_seconds`` starts a new session."""
    aggregations = {"comment_rows": F.count("*"), "total_score": F.sum("score")}
    gap = seconds_interval(gap_seconds)

    def merge_batch(batch: DataFrame, store: Store) -> None:
        spans = aggregate_spans_by_time_bucket(
            batch, "user_id", "creation_date", gap_seconds, aggregations
        )
        time_bounds = batch.groupBy("user_id").agg(
            (F.min("creation_date") - gap).alias("earliest"),
            (F.max("creation_date") + gap).alias("latest"),
        )
        affected_sessions = checkpoint(
            store.read_matching(SESSIONS, time_bounds.select("user_id"))
            .join(time_bounds, "user_id")
            .filter(
                (F.col(END) >= F.col("earliest")) & (F.col(START) <= F.col("latest"))
            )
            .select(*spans.columns)
        )
        merged = merge_spans(
            spans.union(affected_sessions), "user_id", gap_seconds, list(aggregations)
        )
        store.upsert(SESSIONS, merged, remove=affected_sessions)

    valid_comments = comments.dropna(subset=["user_id", "creation_date"])
    deduplicated = deduplicate_stream(
        valid_comments.select("id", "user_id", "creation_date", "score")
    )
    return start_store_sink(deduplicated, folder, merge_batch, every=every)


def result(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sessions so far, including those that may still be extended."""
    return Store(spark, folder).read(SESSIONS)
