"""Many-to-one joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and
no downstream step relies on the partitioning. These joins work in any plan, and jobs use them when
the many side cannot be aggregated first.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askmill.session import shuffle_partitions
from askmill.workspace import checkpoint, collect_scalar

SALT_COLUMN = "_lane"

# Session config keys and their defaults.
HOT_KEY_ROWS_SETTING = "spark.askmill.hotKeyRows"
HOT_KEY_ROWS = 20_000
BROADCAST_BYTES_SETTING = "spark.askmill.broadcastBytes"
BROADCAST_BYTES = 64 * 1024 * 1024

# A hot key must exceed this fraction of the mean partition size. For any table size, that allows at most
# two hot keys per partition and keeps the total salt buckets to a small multiple of the partition count.
_HOT_PARTITION_SHARE = 0.5


class HotKeys:
    """A table's most frequent keys, each with a salt bucket count scaled to its row count.

    An instance created without arguments has no hot keys.
    """

    def __init__(self, counts: DataFrame | None = None):
        self._counts = counts

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], *, size: int | None = None
    ) -> "HotKeys":
        """Detect the hot keys of ``df`` lazily, in one pre-aggregated scan. Null counts as a key.

        The scan is skipped if ``size``, an upper bound on rows per key, is within the hot key threshold.
        """
        if size is not None and size <= _get_hot_key_threshold(df):
            return cls()
        return cls(
            df.groupBy(F.xxhash64(*key).alias("hash")).agg(F.count("*").alias("rows"))
        )

    @cached_property
    def lanes(self) -> dict[int, int]:
        """A mapping from each hot key's hash to its salt bucket count, which is a power of two."""
        if self._counts is None:
            return {}
        row_count = F.col("rows")
        num_partitions = shuffle_partitions(self._counts.sparkSession)
        skew_threshold = self._counts.agg(
            F.sum(row_count) * _HOT_PARTITION_SHARE / num_partitions
        ).scalar()
        threshold = F.greatest(
            skew_threshold, F.lit(_get_hot_key_threshold(self._counts))
        )
        key_loads = self._counts.select("hash", (row_count / threshold).alias("load"))
        return {
            key: 2 ** math.ceil(math.log2(2 * load))
            for key, load in key_loads.filter(F.col("load") > 1).collect()
        }

    def join_key(self, key: Sequence[str]) -> list[str]:
        """Return the join key for the outputs of ``spread`` and ``copy``, including any salt column."""
        return [*key, SALT_COLUMN] if self.lanes else list(key)

    def spread(self, df: DataFrame, key: Sequence[str], by: Sequence[str]) -> DataFrame:
        """Assign each hot key row to a salt bucket. The salt is a hash, so task retries are deterministic."""
        if not self.lanes:
            return df
        return df.withColumn(
            SALT_COLUMN, F.pmod(F.xxhash64(*by), self._lane_count(key)).cast("int")
        )

    def copy(self, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replicate each hot key row across all of that key's salt buckets."""
        if not self.lanes:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._lane_count(key) - 1))
        )

    def _lane_count(self, key: Sequence[str]) -> Column:
        # Use one set per bucket count: Spark does a hash lookup on a set but scans a map literal linearly.
        hashes_by_count = defaultdict(list)
        for key_hash, bucket_count in sorted(self.lanes.items()):
            hashes_by_count[bucket_count].append(key_hash)
        hash_col = F.xxhash64(*key)
        return F.coalesce(
            *(
                F.when(hash_col.isin(hashes), count)
                for count, hashes in hashes_by_count.items()
            ),
            F.lit(1),
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key, salting only the hot keys.

    The result equals ``df.join(lookup_df, key, how)``. ``spread_by`` names the columns hashed for the
    salt, which should vary within a key. Pass ``hot`` when the hot keys can be found from a cheaper
    table than ``df``. Hot key detection is skipped if Spark's size estimate allows a broadcast join.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A lookup cannot be a {how} join: it would repeat the copied rows."
        )
    if df.select(*key).dtypes != lookup_df.select(*key).dtypes:
        raise TypeError(f"The key {list(key)} must have the same types on both sides.")
    if _will_auto_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key), how)
    hot = hot or HotKeys.of(df, key)
    joined = hot.spread(df, key, spread_by).join(
        hot.copy(lookup_df, key), hot.join_key(key), how
    )
    return joined.drop(SALT_COLUMN)


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. Rows with a null key get nulls.

    Uses a window if there are no hot keys. Otherwise it uses an aggregation and a ``lookup_join``,
    which scans ``df`` twice, so ``df`` should be cheap to read.
    """
    hot = hot or HotKeys.of(df, key)
    if hot.lanes:
        group_totals = df.groupBy(*key).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        joined = lookup_join(
            df, group_totals, key, spread_by=spread_by, how="left", hot=hot
        )
        return joined.select(*df.columns, *aggregates)
    window = Window.partitionBy(*key)
    has_key = reduce(and_, map(F.isnotnull, key))
    return df.withColumns(
        {name: F.when(has_key, agg.over(window)) for name, agg in aggregates.items()}
    )


def adaptive_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table that is far smaller than Spark would estimate.

    The lookup table is materialised and measured first. If it fits the broadcast limit, it is
    broadcast and ``df`` is not shuffled. Otherwise this falls back to ``lookup_join``.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key), how)
    return lookup_join(df, lookup_df, key, spread_by=spread_by, how=how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit. This scans ``df``, so it should be cheap to read."""
    size_bytes = (
        collect_scalar(df, F.sum(F.octet_length(F.to_json(F.struct("*"))))) or 0
    )
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def _will_auto_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
