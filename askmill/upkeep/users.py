"""Maintain an SCD Type 2 user history from full exports, with a validity interval per version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askmill.operators.joins import adaptive_lookup_join
from askmill.sources.store import Store, StoredTable
from askmill.workspace import checkpoint

TRACKED_COLUMNS = ("display_name", "reputation", "location")

HISTORY = StoredTable(
    "history",
    "id BIGINT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ,"
    " display_name STRING, reputation BIGINT, location STRING",
    key=["id", "valid_from"],
)
MERGED_EXPORTS = StoredTable("exports", "exported_at TIMESTAMP_NTZ")


def merge_user_exports(snapshots: DataFrame, folder: str) -> None:
    """Merge one or more full exports into the history table, skipping those already merged.

    A version stays open while its user appears in every export with the same values. Its exclusive
    end is the first export in which the user is changed or missing. Only new and newly closed
    versions are written.
    """
    store = Store(snapshots.sparkSession, folder)
    merged_exports = store.read(MERGED_EXPORTS)
    new_exports = checkpoint(
        snapshots.select("exported_at")
        .distinct()
        .join(merged_exports, "exported_at", "anti")
    )
    if new_exports.isEmpty():
        return
    first_export_ts = new_exports.agg(F.min("exported_at")).scalar()
    if not merged_exports.filter(F.col("exported_at") > first_export_ts).isEmpty():
        raise ValueError(
            "An export is older than the stored history; rebuild it in a new folder."
        )

    # An unpartitioned window is safe here because there is only one row per export.
    next_export_ts = F.lead("exported_at").over(Window.orderBy("exported_at"))
    snapshot_intervals = adaptive_lookup_join(
        snapshots.select("id", "exported_at", *TRACKED_COLUMNS).distinct(),
        new_exports.withColumn("valid_to", next_export_ts),
        ["exported_at"],
        spread_by=["id"],
    ).withColumnRenamed("exported_at", "valid_from")
    open_versions = (
        store.read(HISTORY)
        .filter(F.isnull("valid_to"))
        .withColumn("valid_to", first_export_ts)
    )

    versions = _merge_adjacent_intervals(open_versions.unionByName(snapshot_intervals))
    is_changed = (F.col("valid_from") >= first_export_ts) | F.isnotnull("valid_to")
    store.upsert(HISTORY, versions.filter(is_changed))
    store.append(MERGED_EXPORTS, new_exports)
    store.publish()


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored versions. ``valid_to`` is null for those current as of the latest export."""
    return Store(spark, folder).read(HISTORY)


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge a user's adjacent intervals with equal values. Expects one interval per user and export."""
    user_window = Window.partitionBy("id").orderBy("valid_from")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    extends_previous = F.lag("valid_to").over(user_window).eqNullSafe(
        F.col("valid_from")
    ) & (F.lag(tracked_values).over(user_window).eqNullSafe(tracked_values))
    return (
        intervals.withColumn("starts", ~extends_previous)
        .withColumn(
            "since",
            F.max(F.when(F.col("starts"), F.col("valid_from"))).over(user_window),
        )
        .withColumn("ends", F.lead("starts", default=True).over(user_window))
        .filter("ends")
        .select("id", F.col("since").alias("valid_from"), "valid_to", *TRACKED_COLUMNS)
    )
