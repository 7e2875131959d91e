"""Join the post and comment streams to find comments made within a day of each question.

Lateness is unbounded, so Spark's stream-stream join would keep every comment in state indefinitely
and skew a hot post's comments into one task. However, each post arrives only once, after which its
comments can be resolved permanently. Only comments whose post has not yet arrived are buffered,
and they are not read again until a batch contains a post with a nearby ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askmill.functions.dates import SECONDS_PER_DAY, seconds_between
from askmill.functions.posts import is_question
from askmill.operators.joins import lookup_join
from askmill.operators.reshape import union_tables
from askmill.sources.store import Store, StoredTable
from askmill.streaming.runner import deduplicate_stream, start_store_sink
from askmill.workspace import checkpoint

# asked_at is null unless the post is a question with a creation date.
SEEN_POSTS = StoredTable(
    "arrived_posts",
    "post_id BIGINT, owner_user_id BIGINT, asked_at TIMESTAMP_NTZ",
    sorted_by=["post_id"],
)
PENDING_COMMENTS = StoredTable(
    "waiting_comments",
    "comment_id BIGINT, post_id BIGINT, score BIGINT, creation_date TIMESTAMP_NTZ",
    key=["post_id", "comment_id"],
)
MATCHES = StoredTable(
    "early_comments",
    "comment_id BIGINT, post_id BIGINT, owner_user_id BIGINT, score BIGINT, delay_seconds BIGINT",
)


def start(
    posts: DataFrame,
    comments: DataFrame,
    folder: str,
    *,
    within_seconds: int = SECONDS_PER_DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Append deduplicated comments made within ``within_seconds`` of their question, in any arrival order."""
    created_at = F.col("creation_date")
    delay = seconds_between("asked_at", "creation_date")

    def match_batch(batch: DataFrame, store: Store) -> None:
        new_posts = batch.filter(F.isnull("comment_id"))
        store.append(SEEN_POSTS, new_posts)
        pending_comments = store.read_matching(
            PENDING_COMMENTS, new_posts.select("post_id")
        )
        new_comments = batch.filter(F.isnotnull("comment_id")).select(
            *pending_comments.columns
        )
        candidates = checkpoint(
            union_tables(
                [new_comments, pending_comments.withColumn("has_waited", F.lit(True))]
            )
        )
        post_lookup = store.read_matching(
            SEEN_POSTS, candidates.select("post_id").distinct()
        )
        post_lookup = post_lookup.withColumn("has_post", F.lit(True))
        joined = checkpoint(
            lookup_join(
                candidates,
                post_lookup,
                ["post_id"],
                spread_by=["comment_id"],
                how="left",
            )
        )

        early_comments = joined.filter(
            (created_at >= F.col("asked_at")) & (delay < within_seconds)
        )
        store.append(MATCHES, early_comments.withColumn("delay_seconds", delay))
        store.upsert(
            PENDING_COMMENTS,
            joined.filter(F.isnull("has_post") & F.isnull("has_waited")),
            remove=joined.filter(F.col("has_post") & F.col("has_waited")),
        )

    post_events = posts.select(
        F.col("id").alias("post_id"),
        "owner_user_id",
        F.when(is_question(), created_at).alias("asked_at"),
    )
    comment_events = comments.select(
        F.col("id").alias("comment_id"), "post_id", "score", "creation_date"
    )
    deduplicated = deduplicate_stream(
        comment_events.dropna(subset=["post_id", "creation_date"]), ["comment_id"]
    )
    return start_store_sink(
        union_tables([post_events, deduplicated]), folder, match_batch, every=every
    )


def result(spark: SparkSession, folder: str) -> DataFrame:
    """Return all early comments matched so far."""
    return Store(spark, folder).read(MATCHES)
