"""Daily vote counts, finalised when each day closes, with late votes stored in a separate table.

A watermark could also close daily windows, but Spark silently drops late rows. Instead, each batch
determines which days to close from the stored counts of the days that are still open.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askmill.functions.columns import or_zero
from askmill.functions.dates import to_day
from askmill.operators.reshape import union_tables
from askmill.sources.schemas import TEXT, VOTES, build_schema
from askmill.sources.store import Store, StoredTable
from askmill.streaming.runner import deduplicate_stream, start_store_sink
from askmill.workspace import checkpoint, collect_scalar

LATE, UNDATED = "late", "undated"

_COUNTS = "day DATE, vote_type_id BIGINT, votes BIGINT"
CLOSED_DAYS = StoredTable("closed_days", _COUNTS)
OPEN_DAYS = StoredTable("open_days", _COUNTS)
REJECTED_VOTES = StoredTable("set_aside", build_schema({"reason": TEXT}, after=VOTES))


def start(
    votes: DataFrame,
    folder: str,
    *,
    allowed_lateness_days: int = 30,
    every: str | None = None
) -> StreamingQuery:
    """Count deduplicated votes. A day closes once a vote dated over ``allowed_lateness_days`` later arrives."""
    day = F.col("day")

    def build_closed_day_filter(counts: DataFrame) -> Column:
        latest_day = F.lit(collect_scalar(counts, F.max(F.unix_date(day)))).cast("int")
        return latest_day - F.unix_date(day) > allowed_lateness_days

    def update_daily_counts(batch: DataFrame, store: Store) -> None:
        batch = batch.withColumn("day", to_day("creation_date"))
        open_counts = store.read(OPEN_DAYS)
        # The latest day is always open, so the open days also track the stream's event-time progress.
        was_closed = (
            build_closed_day_filter(open_counts)
            if store.has(OPEN_DAYS)
            else F.lit(False)
        )
        classified = batch.withColumn(
            "reason", F.when(day.isNull(), UNDATED).when(was_closed, LATE)
        )
        store.append(REJECTED_VOTES, classified.filter(F.isnotnull("reason")))

        on_time = classified.filter(F.isnull("reason")).select(
            day, "vote_type_id", F.lit(1).alias("votes")
        )
        # Checkpoint the small aggregate so later steps do not rescan the batch.
        counts = checkpoint(
            on_time.union(open_counts)
            .groupBy(day, "vote_type_id")
            .agg(F.sum("votes").alias("votes"))
        )
        is_closed = build_closed_day_filter(counts)
        store.append(CLOSED_DAYS, counts.filter(is_closed))
        store.replace(OPEN_DAYS, counts.filter(~is_closed))

    return start_store_sink(
        deduplicate_stream(votes),
        folder,
        update_daily_counts,
        every=every,
        reads_whole_batch=True,
    )


def result(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``votes`` and ``late_votes`` per day and type. Totals include open days and late votes."""
    store = Store(spark, folder)
    late_votes = store.read(REJECTED_VOTES).filter(F.col("reason") == LATE)
    late_counts = late_votes.select(
        to_day("creation_date").alias("day"),
        "vote_type_id",
        F.lit(1).alias("votes"),
        F.lit(1).alias("late_votes"),
    )
    return (
        union_tables([store.read(CLOSED_DAYS), store.read(OPEN_DAYS), late_counts])
        .groupBy("day", "vote_type_id")
        .agg(
            F.sum("votes").alias("votes"),
            or_zero(F.sum("late_votes")).alias("late_votes"),
        )
    )
