"""Track each post's latest version and view count growth from out-of-order updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from askmill.sources.store import Store, StoredTable
from askmill.streaming.runner import deduplicate_stream, start_store_sink

POST_STATE = StoredTable(
    "post_state",
    "id BIGINT, versions BIGINT, exported_at TIMESTAMP_NTZ, title STRING, view_count BIGINT,"
    " is_deleted BOOLEAN, views_gained BIGINT",
    key=["id"],
)


def start(
    updates: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates deduplicated versions per post and upserts the changed posts."""
    version_columns = ["exported_at", "title", "view_count", "is_deleted"]
    versions = updates.withColumn("is_deleted", F.isnotnull("deletion_date")).select(
        "id", *version_columns
    )
    state = (
        deduplicate_stream(versions, ["id", "exported_at"])
        .groupBy("id")
        .agg(
            F.count("*").alias("versions"),
            F.max_by(F.struct(*version_columns), "exported_at").alias("latest"),
            F.min_by("view_count", "exported_at").alias("first_views"),
        )
        .select("id", "versions", "latest.*", "first_views")
        .withColumn("views_gained", F.col("view_count") - F.col("first_views"))
    )

    def upsert_changed_posts(changed_posts: DataFrame, store: Store) -> None:
        store.upsert(POST_STATE, changed_posts)

    return start_store_sink(
        state, folder, upsert_changed_posts, output_mode="update", every=every
    )


def result(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per post that has received an update, including deleted posts."""
    return Store(spark, folder).read(POST_STATE)
