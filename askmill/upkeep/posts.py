"""Maintain the posts table by merging inserts, updates and deletes from later exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.operators.ranking import latest_per_key
from askmill.sources.schemas import POST_UPDATES, TIME
from askmill.sources.store import Store, StoredTable

# Deleted posts are kept as tombstones so that a late-arriving older update cannot restore them.
POST_VERSIONS = StoredTable("posts", POST_UPDATES, key=["id"])


def initialize_posts(posts: DataFrame, folder: str) -> None:
    """Initialize the table from a full export. Do nothing if the store is already initialized."""
    store = Store(posts.sparkSession, folder)
    if store.version < 0:
        null_ts = F.lit(None).cast(TIME)
        store.replace(
            POST_VERSIONS,
            posts.withColumns({"exported_at": null_ts, "deletion_date": null_ts}),
        )
        store.publish()


def merge_post_updates(updates: DataFrame, folder: str) -> None:
    """Upsert each post's latest update if newer than the stored row, regardless of arrival order."""
    store = Store(updates.sparkSession, folder)
    store.upsert(POST_VERSIONS, get_newer_versions(updates, store, POST_VERSIONS))
    store.publish()


def read_current_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-deleted posts, each with the ``exported_at`` of its last update, if any."""
    versions = Store(spark, folder).read(POST_VERSIONS)
    return versions.filter(F.isnull("deletion_date")).drop("deletion_date")


def get_newer_versions(
    updates: DataFrame, store: Store, table: StoredTable
) -> DataFrame:
    """Return each id's latest update if newer than its existing row, which is attached as ``stored``."""
    latest_updates = latest_per_key(updates, ["id"], "exported_at")
    stored_df = store.read_matching(table, updates.select("id").distinct()).select(
        "id", F.struct("*").alias("stored")
    )
    stored_exported_at = F.col("stored.exported_at")
    return latest_updates.join(stored_df, "id", "left").filter(
        stored_exported_at.isNull() | (F.col("exported_at") > stored_exported_at)
    )
