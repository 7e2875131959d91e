"""Block-partitioned shuffles of graph data as NumPy arrays, for algorithms with 100+ iterations.

Query planning dominates the runtime if each iteration is a query, and per-row overhead dominates if
the graph is large. Here Spark shuffles one columnar batch from each block to each other block.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from askmill.functions.chance import uniform_hash_array

ColumnArrays = dict[str, np.ndarray]
BlockMessage = tuple[int, ColumnArrays]
# Maps each skewed key (too many rows for one block) to the number of blocks it is salted across.
SaltCounts = Mapping[int, int]

# Blocks target SMALL_BLOCK_ROWS rows until every core has a block, then grow to LARGE_BLOCK_ROWS.
SMALL_BLOCK_ROWS = 100_000
LARGE_BLOCK_ROWS = 500_000


@dataclass(frozen=True)
class Blocks:
    """A hash partitioning scheme with ``count`` blocks of about ``rows`` rows each."""

    count: int
    rows: int

    @classmethod
    def of(cls, df: DataFrame) -> "Blocks":
        """Choose the block count and size for ``df``, which should be cheap to count."""
        num_rows = max(df.count(), 1)
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_blocks = min(
            math.ceil(num_rows / SMALL_BLOCK_ROWS),
            num_cores * math.ceil(num_rows / num_cores / LARGE_BLOCK_ROWS),
        )
        return cls(num_blocks, math.ceil(num_rows / num_blocks))

    def lanes(self, key_sizes: Iterable[tuple[int, int]]) -> SaltCounts:
        """Compute each key's salt count from ``(key, maximum row count)`` pairs."""
        return {
            int(key): min(self.count, math.ceil(size / self.rows))
            for key, size in key_sizes
        }

    def home(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's block ID before salting."""
        return (uniform_hash_array(keys, 0) * self.count).astype(np.int64)

    def spread(
        self, batch: ColumnArrays, key: str, by: str, lanes: SaltCounts
    ) -> Iterator[BlockMessage]:
        """Partition rows by ``key``, salting skewed keys with a hash of the column ``by``."""
        salts = (
            (
                uniform_hash_array(batch[by], 1) * _get_salt_counts(batch[key], lanes)
            ).astype(np.int64)
            if lanes
            else 0
        )
        return self._parcels(batch, self.home(batch[key]) + salts)

    def copy(
        self, batch: ColumnArrays, key: str, lanes: SaltCounts
    ) -> Iterator[BlockMessage]:
        """Partition rows by ``key``, replicating each row to every block its key is salted across."""
        salt_counts = _get_salt_counts(batch[key], lanes)
        replicated = {
            name: np.repeat(values, salt_counts) for name, values in batch.items()
        }
        salts = np.arange(salt_counts.sum()) - np.repeat(
            salt_counts.cumsum() - salt_counts, salt_counts
        )
        return self._parcels(replicated, self.home(replicated[key]) + salts)

    def gather(self, messages: RDD) -> RDD:
        """Merge messages into one batch per block, concatenating columns by name."""
        if self.count == 1:
            return messages.coalesce(1).mapPartitions(
                lambda partition: [
                    (0, _concat_columns(batch for _, batch in partition))
                ]
            )
        return messages.groupByKey(self.count).mapValues(_concat_columns)

    def load(
        self,
        df: DataFrame,
        partition_fn: Callable[[ColumnArrays], Iterator[BlockMessage]],
    ) -> RDD:
        """Load a DataFrame of non-null integers into the blocks assigned by ``partition_fn``."""
        column_names = df.columns

        def build_messages(rows: Iterator[tuple]) -> Iterator[BlockMessage]:
            while len(
                values := np.fromiter(
                    chain.from_iterable(islice(rows, LARGE_BLOCK_ROWS)), np.int64
                )
            ):
                yield from partition_fn(
                    dict(zip(column_names, values.reshape(-1, len(column_names)).T))
                )

        return self.gather(df.coalesce(self.count).rdd.mapPartitions(build_messages))

    def _parcels(
        self, batch: ColumnArrays, destinations: np.ndarray
    ) -> Iterator[BlockMessage]:
        block_ids = (destinations % self.count).astype(np.min_scalar_type(self.count))
        for block_id, indices in enumerate(
            np.split(
                np.argsort(block_ids, kind="stable"), np.bincount(block_ids).cumsum()
            )
        ):
            if len(indices):
                yield block_id, take(batch, indices)


def take(batch: ColumnArrays, indexer: np.ndarray) -> ColumnArrays:
    """Select rows by integer indices or a boolean mask."""
    return {name: values[indexer] for name, values in batch.items()}


def _get_salt_counts(keys: np.ndarray, lanes: SaltCounts) -> np.ndarray:
    if not lanes:
        return np.ones(len(keys), np.int64)
    skewed_keys, salt_counts = np.array(sorted(lanes.items())).T
    indices = np.searchsorted(skewed_keys[:-1], keys)
    return np.where(skewed_keys[indices] == keys, salt_counts[indices], 1)


def _concat_columns(parts: Iterable[ColumnArrays]) -> ColumnArrays:
    columns = defaultdict(list)
    for part in parts:
        for name, values in part.items():
            columns[name].append(values)
    return {name: np.concatenate(values) for name, values in columns.items()}
