"""Streaming leaderboard of questions ranked by total comment score."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askmill.operators.ranking import top_k
from askmill.plans import steps
from askmill.sources.store import Store, StoredTable
from askmill.streaming.runner import deduplicate_stream, start_store_sink
from askmill.workspace import checkpoint

_QUESTION_SCHEMA = (
    "post_id BIGINT, title STRING, comments_total_score BIGINT, display_name STRING"
)
# Store all totals: scores can be negative, so a leader can drop and be replaced by any other question.
SCORED_QUESTIONS = StoredTable("scored_questions", _QUESTION_SCHEMA, key=["post_id"])
LEADERS = StoredTable("leaders", f"position INT, {_QUESTION_SCHEMA}")
POST_DETAILS = StoredTable(
    "headings",
    "post_id BIGINT, title STRING, display_name STRING",
    sorted_by=["post_id"],
)


def start(
    comments: DataFrame,
    posts: DataFrame,
    users: DataFrame,
    folder: str,
    *,
    limit: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate comments and update the stored leaderboard. ``posts`` and ``users`` are static.

    The first batch stores each question's title and author. Later batches scan only the key ranges
    of the affected questions, unless a leader's score decreases.
    """
    sort_order = [F.desc("comments_total_score"), "post_id"]

    def update_leaderboard(updated_totals: DataFrame, store: Store) -> None:
        if not store.has(POST_DETAILS):
            questions = steps.select_questions(posts)
            hot_owner_keys = steps.find_hot_owner_keys(posts)
            store.replace(
                POST_DETAILS,
                steps.with_owners(questions, users, "display_name", hot=hot_owner_keys),
            )
        scored_questions = checkpoint(
            updated_totals.join(
                store.read_matching(POST_DETAILS, updated_totals.select("post_id")),
                "post_id",
            )
        )
        store.upsert(SCORED_QUESTIONS, scored_questions)

        previous_leaders = store.read(LEADERS).drop("position")
        updated_leaders = scored_questions.join(
            previous_leaders.select(
                "post_id", F.col("comments_total_score").alias("before")
            ),
            "post_id",
        )
        if updated_leaders.filter(
            F.col("comments_total_score") < F.col("before")
        ).isEmpty():
            candidates = scored_questions.unionByName(
                previous_leaders.join(updated_leaders, "post_id", "anti")
            )
        else:
            candidates = store.read(SCORED_QUESTIONS)
        leaders = top_k(candidates, limit, sort_order)
        # The unpartitioned window is safe because it processes at most ``limit`` rows.
        store.replace(
            LEADERS,
            leaders.withColumn(
                "position", F.row_number().over(Window.orderBy(*sort_order))
            ),
        )

    deduplicated = deduplicate_stream(
        comments.filter(F.isnotnull("post_id")).select("id", "post_id", "score")
    )
    totals = deduplicated.groupBy("post_id").agg(
        F.sum("score").alias("comments_total_score")
    )
    return start_store_sink(
        totals, folder, update_leaderboard, output_mode="update", every=every
    )


def result(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current leaderboard, with positions starting at 1."""
    return Store(spark, folder).read(LEADERS)
