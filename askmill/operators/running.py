"""Row numbers and running totals over data too large for a single task.

Spark processes each window partition in one task. These operators instead range-partition the rows,
process each partition independently, and carry aggregates forward from preceding partitions. The
partitions are checkpointed because Spark resamples the range boundaries for every plan that uses them.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.operators.joins import adaptive_lookup_join
from askmill.operators.reshape import union_tables
from askmill.workspace import checkpoint

_PARTITION_ID_COLUMN = "_slice"


def with_row_number(df: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a 1-based row number that follows and preserves the current order, as set by ``orderBy``."""
    with_ids = checkpoint(
        df.withColumns(
            {
                _PARTITION_ID_COLUMN: F.spark_partition_id(),
                "_mark": F.monotonically_increasing_id(),
            }
        )
    )
    # Ids are consecutive within a partition, so one offset per partition converts them to row numbers.
    partition_stats = sorted(
        with_ids.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.min("_mark"), F.count("*"))
        .collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(n, 0)}L" for n in range(max(offsets, default=0) + 1)
    )
    row_number = (
        F.col("_mark") + F.expr(f"array({offsets_sql})")[F.col(_PARTITION_ID_COLUMN)]
    )
    return with_ids.select(row_number.alias(output_col), "*").drop(
        _PARTITION_ID_COLUMN, "_mark"
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add global running sums and maxima, including the current row, ascending by ``order_by``.

    ``sums`` and ``maxima`` map each output column to its input column. Nulls are ignored. Rows that
    tie on ``order_by`` share a partition, so end it with a tie-breaker column to avoid skew.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum(column) for name, column in sums.items()}
    aggregates |= {name: F.max(column) for name, column in maxima.items()}
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            _PARTITION_ID_COLUMN, F.spark_partition_id()
        )
    )

    # One row per partition, so the number of shuffle partitions bounds this window and the broadcast.
    subtotals = partitioned.groupBy(_PARTITION_ID_COLUMN).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    preceding_window = Window.orderBy(_PARTITION_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_struct = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(F.max(name).over(preceding_window).alias(name) for name in maxima),
    )

    local_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_totals = F.col("_carried")
    return (
        partitioned.withColumns(
            {name: agg.over(local_window) for name, agg in aggregates.items()}
        )
        .join(
            F.broadcast(
                subtotals.select(_PARTITION_ID_COLUMN, prefix_struct.alias("_carried"))
            ),
            _PARTITION_ID_COLUMN,
        )
        .withColumns(
            {name: or_zero(name) + or_zero(prefix_totals[name]) for name in sums}
        )
        .withColumns({name: F.greatest(name, prefix_totals[name]) for name in maxima})
        .drop(_PARTITION_ID_COLUMN, "_carried")
    )


def compute_value_positions(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each distinct value's sorted position within its group, for exact order statistics.

    Returns one row per group and value, with ``copies`` (its frequency), ``last_position`` (the
    1-based position of its last occurrence) and ``group_size``. Intended for a few large groups
    with non-null keys, such as years.
    """
    counts = df.groupBy(group_col, value_col).agg(F.count("*").alias("copies"))
    cumulative = with_running_totals(
        counts, [group_col, value_col], sums={"_through": "copies"}
    )
    sizes = cumulative.groupBy(group_col).agg(F.sum("copies").alias("group_size"))
    offset = F.sum("group_size").over(Window.orderBy(group_col)) - F.col("group_size")
    joined = adaptive_lookup_join(
        cumulative,
        sizes.withColumn("_before", offset),
        [group_col],
        spread_by=[value_col],
    )
    last_position = (F.col("_through") - F.col("_before")).alias("last_position")
    return joined.select(group_col, value_col, "copies", last_position, "group_size")


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, *, at: str, since: str, spread_by: str
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key with ``since`` at or before ``at``.

    Unmatched rows are kept, with null history columns. Both tables are sorted together once, so
    the work is linear however many rows and versions one key has. ``history`` must be unique per
    key and timestamp. ``spread_by`` names a tie-breaker column that varies across the rows of ``df``.
    """
    history_cols = [name for name in history.columns if name != key]
    versions = history.dropna(subset=[key, since]).select(
        F.col(key).alias("_key"),
        F.col(since).alias("_time"),
        F.lit(False).alias("_is_row"),
        F.struct(key, since, *(name for name in history_cols if name != since)).alias(
            "_version"
        ),
    )
    probes = df.withColumns(
        {"_key": F.col(key), "_time": F.col(at), "_is_row": F.lit(True)}
    )
    merged = with_running_totals(
        union_tables([probes, versions]),
        ["_key", "_time", "_is_row", spread_by],
        maxima={"_latest": "_version"},
    )
    matched_version = F.when(F.col("_latest")[key] == F.col(key), F.col("_latest"))
    return merged.filter("_is_row").select(
        *df.columns, *(matched_version[name].alias(name) for name in history_cols)
    )
