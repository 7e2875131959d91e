"""Shared storage for job checkpoints and intermediate tables.

Everything is stored under ``spark.checkpoint.dir``, which every executor can access, so
intermediate results survive executor loss.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from askmill.session import is_local, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_CACHE_MAY_COALESCE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="askmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Return a unique name that is valid for both folders and tables."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_stats(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with accurate size statistics, for use in iterative algorithms.

    A plain checkpoint inherits its plan's size estimate. Joins multiply these estimates, so after
    a few iterations they prevent all broadcast joins and soon take longer to compute than the query.
    """
    # Caching collects the statistics. The setting lets Spark coalesce a small result's partitions.
    with session_settings(df.sparkSession, {_CACHE_MAY_COALESCE: "true"}):
        df.persist()
    try:
        return checkpoint(df)
    finally:
        df.unpersist()


def materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def collect_scalar(df: DataFrame, agg_expr: Column) -> Any:
    """Run one global aggregate and return its value."""
    return df.agg(agg_expr).collect()[0][0]
