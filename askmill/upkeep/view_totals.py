"""Incrementally maintain view totals per author.

A ledger records each post's contribution. An update subtracts the old contribution from the post's
previous owner and adds the new one to its current owner, so only those owners' totals are written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.functions.posts import is_question
from askmill.operators.reshape import fan_out, union_tables
from askmill.sources.schemas import TIME
from askmill.sources.store import Store, StoredTable
from askmill.upkeep.posts import get_newer_versions
from askmill.workspace import checkpoint

# Deleted posts and non-questions have a null owner here, which excludes them from the totals.
LEDGER = StoredTable(
    "ledger",
    "id BIGINT, exported_at TIMESTAMP_NTZ, owner_user_id BIGINT, view_count BIGINT",
    key=["id"],
)
# viewed_questions counts non-null view counts, to distinguish a sum of 0 from a null sum.
TOTALS = StoredTable(
    "totals",
    "owner_user_id BIGINT, questions BIGINT, viewed_questions BIGINT, views BIGINT,"
    " previous_views BIGINT",
    key=["owner_user_id"],
)
_MEASURES = ("questions", "viewed_questions", "views")


def initialize_view_totals(posts: DataFrame, folder: str) -> None:
    """Initialize the totals from a full export. Do nothing if the store is already initialized."""
    store = Store(posts.sparkSession, folder)
    if store.version >= 0:
        return
    owned_questions = posts.filter(is_question() & F.isnotnull("owner_user_id"))
    store.replace(
        LEDGER, owned_questions.withColumn("exported_at", F.lit(None).cast(TIME))
    )
    by_owner = store.read(LEDGER).groupBy("owner_user_id")
    totals = by_owner.agg(
        F.count("*").alias("questions"),
        F.count("view_count").alias("viewed_questions"),
        or_zero(F.sum("view_count")).alias("views"),
        F.sum("view_count").alias("previous_views"),
    )
    store.replace(TOTALS, totals)
    store.publish()


def apply_post_updates(updates: DataFrame, folder: str) -> None:
    """Apply updates newer than the ledger to the totals, ignoring stale and duplicate updates."""
    store = Store(updates.sparkSession, folder)
    owner = F.when(is_question() & F.isnull("deletion_date"), F.col("owner_user_id"))
    versions = updates.select(
        "id", "exported_at", owner.alias("owner_user_id"), "view_count"
    )
    changes = checkpoint(get_newer_versions(versions, store, LEDGER))

    post_deltas = changes.select(
        fan_out([_signed_measures("stored.", -1), _signed_measures("", 1)])
    )
    sum_exprs = [F.sum(name).alias(name) for name in _MEASURES]
    owner_deltas = (
        post_deltas.filter(F.isnotnull("owner_user_id"))
        .groupBy("owner_user_id")
        .agg(*sum_exprs)
        .filter(" OR ".join(f"{name} != 0" for name in _MEASURES))
    )
    affected_totals = store.read_matching(TOTALS, owner_deltas.select("owner_user_id"))
    by_owner = union_tables([affected_totals, owner_deltas]).groupBy("owner_user_id")
    store.upsert(
        TOTALS,
        by_owner.agg(*sum_exprs, F.max("previous_views").alias("previous_views")),
    )
    store.upsert(LEDGER, changes)
    store.publish()


def view_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each question owner's current (``total_views``) and initial (``previous_views``) totals."""
    totals = Store(spark, folder).read(TOTALS).filter(F.col("questions") > 0)
    total_views = F.when(F.col("viewed_questions") > 0, F.col("views"))
    return totals.select(
        "owner_user_id", "questions", total_views.alias("total_views"), "previous_views"
    )


def _signed_measures(column_prefix: str, sign: int) -> dict[str, Column]:
    views = F.col(f"{column_prefix}view_count")
    return {
        "owner_user_id": F.col(f"{column_prefix}owner_user_id"),
        "questions": F.lit(sign),
        "viewed_questions": F.when(views.isNotNull(), sign).otherwise(0),
        "views": sign * or_zero(views),
    }
