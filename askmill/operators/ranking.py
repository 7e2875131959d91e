"""Top-k selection, globally and per group, with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName, as_column

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
EARLY_LIMIT_ROWS = 1_000


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, projected to ``columns``, which also break ties.

    Each task keeps only its local top ``k`` rows, which avoids a global sort.
    """
    columns = columns or df.columns
    return df.orderBy(*order_by, *columns).limit(k).select(*columns)


def top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``position``.

    For ``k`` up to ``EARLY_LIMIT_ROWS``, Spark applies the limit in each task before the shuffle,
    so even a very large group shuffles only ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def latest_per_key(df: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest row for each key by ``time_col``. Tied rows must be exact duplicates."""
    return top_k_per_group(df, 1, key, [F.desc(time_col)]).drop("position")


def best_by(candidate: ColumnOrName, score: ColumnOrName) -> Column:
    """Return an aggregate expression that selects the candidate with the highest score.

    Null scores rank last, and ties go to the smallest candidate, nulls first. Spark's ``max_by``
    is non-deterministic on ties.
    """
    score = as_column(score)
    return F.min_by(candidate, F.struct(score.isNull(), -score, candidate))


def filter_group_max(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Keep the rows with the highest score in each group, including ties."""
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(score_col)))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")
