"""Exact top-k search by inner product in a pivot-distance index (after iDistance, Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance from it. Vectors are sorted by that key and
partitioned into thin annuli and evenly sized shards, so a heavily duplicated vector spans many shards.
A query first searches its home shard, where it would be stored. Its k-th best score there is a lower
bound, and it then probes only the other shards whose upper bound reaches it. Queries are shuffled,
never broadcast. Vectors are shuffled and stored in the narrowest integer type that fits, which reduces
both the number of shards and the size of each query replica.

Pruning depends on the data: it is effective for clustered vectors, but negligible for vectors spread
uniformly over many dimensions, where the search degrades to a blocked scan. Results are exact either way.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName, or_zero
from askmill.llm.annuli import (
    LOWEST,
    Annuli,
    as_matrix,
    distances,
    squared_norms,
    search,
)
from askmill.llm.texts import Batches, map_batches
from askmill.operators.joins import HotKeys
from askmill.operators.ranking import top_k, top_k_per_group
from askmill.workspace import checkpoint, make_unique_path, materialize_to_parquet

SHARD_BYTES = 64 * 1024 * 1024

_ANNULUS_ROWS = 256
_PIVOT_ITERATIONS = 5
_QUERY_BATCH_SIZE = 1_024
_ROUTE_BATCH_SIZE = 100_000
_ANNULI_SCHEMA = "pivot long, inner double, outer double, energy double, ids array<long>, vectors binary"
_HITS_SCHEMA = "query_id long, vec_id long, score long"
_INT_TYPE_BY_BYTES = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}


def quantise(embedding: ColumnOrName, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any is null or not finite."""
    is_valid = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_valid,
        F.transform(embedding, lambda x: F.floor(x.cast("double") * float(scale))),
    )


@dataclass(frozen=True)
class PivotIndex:
    """A vector index of stored ``annuli`` and a broadcast ``outline`` of each pivot's distance range per shard.

    The outline has at most one entry per shard plus one per pivot.
    """

    annuli: DataFrame
    outline: Broadcast

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        pivots: int = 64,
        sample_rows: int = 10_000,
        shard_bytes: int = SHARD_BYTES,
    ) -> "PivotIndex":
        """Index every ``vec_id`` and integer ``vector``. ``sample_rows`` limits only the pivot-fitting sample.

        Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded,
        duplicate rows are separate candidates, and extra columns are ignored.
        """
        spark = vectors.sparkSession
        valid_vectors = _filter_valid_vectors(vectors)
        count, dimensions, component_bytes = _compute_vector_stats(valid_vectors)
        valid_vectors = _downcast_vectors(valid_vectors, component_bytes)
        # Downsample first so that each task does not send a full-size sample of its own.
        downsampled = valid_vectors.sample(
            min((2 * sample_rows + 100) / max(count, 1), 1.0), seed=0
        )
        sample = top_k(downsampled, sample_rows, [F.xxhash64("vec_id")]).toArrow()
        centroids = _fit_pivots(as_matrix(sample["vector"], dimensions), pivots)

        def assign_pivots(batches: Batches) -> Batches:
            for batch in batches:
                pivot_distances = distances(
                    as_matrix(batch["vector"], dimensions), centroids
                )
                keyed = batch.append_column(
                    "pivot", pa.array(pivot_distances.argmin(axis=1))
                )
                yield keyed.append_column(
                    "distance", pa.array(pivot_distances.min(axis=1))
                )

        sort_cols = ["pivot", "distance", "vec_id", "copy"]
        keyed = map_batches(
            valid_vectors,
            assign_pivots,
            f"{valid_vectors.schema.toDDL()}, pivot long, distance double",
        )
        # A unique row id lets range partitioning spread even exact duplicates across shards.
        keyed = checkpoint(keyed.withColumn("copy", F.monotonically_increasing_id()))
        num_shards = max(
            math.ceil(count * dimensions * component_bytes / shard_bytes),
            spark.sparkContext.defaultParallelism,
        )
        partitioned = keyed.repartitionByRange(
            num_shards, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        annulus_rows = map_batches(
            partitioned,
            lambda batches: (
                _split_into_annuli(batch, dimensions, component_bytes)
                for batch in batches
            ),
            _ANNULI_SCHEMA,
        )
        annuli = materialize_to_parquet(
            annulus_rows.withColumn("shard", F.spark_partition_id()),
            make_unique_path(spark, "annuli"),
        )

        range_aggs = [
            F.min("inner").alias("inner"),
            F.max("outer").alias("outer"),
            F.max("energy").alias("energy"),
        ]
        outline = annuli.groupBy("shard", "pivot").agg(*range_aggs).toArrow()
        return cls(
            annuli,
            spark.sparkContext.broadcast(
                (Annuli.of(centroids, outline), outline["shard"].to_numpy())
            ),
        )

    def top_k(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` best hits per query.

        Queries have the same schema as the indexed rows and never match their own id. Ties go to the
        smaller id. Queries are deduplicated by id, keeping the smallest vector. Scores are exact, but
        saturate at the limits of a 64-bit integer. An empty index or query set returns no rows.
        """
        by_id = _filter_valid_vectors(queries).groupBy(
            F.col("vec_id").alias("query_id")
        )
        deduplicated = checkpoint(
            by_id.agg(F.min("vector").alias("vector")).withColumn(
                "floor", F.lit(LOWEST)
            )
        )
        *_, component_bytes = _compute_vector_stats(deduplicated)
        routed_queries = checkpoint(
            self._route(
                _downcast_vectors(deduplicated, component_bytes),
                _route_to_nearest_shard,
            )
        )
        initial_hits = checkpoint(self._probe(routed_queries, k))
        lower_bounds = initial_hits.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("kth")
        )
        bounded_queries = routed_queries.join(
            lower_bounds, "query_id", "left"
        ).withColumn("floor", F.coalesce("kth", "floor"))
        hits = initial_hits.union(
            self._probe(
                self._route(checkpoint(bounded_queries), _route_to_candidate_shards), k
            )
        )
        top_hits = top_k_per_group(hits, k, ["query_id"], [F.desc("score"), "vec_id"])
        return top_hits.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )

    def _route(
        self,
        queries: DataFrame,
        select_shards: Callable[..., tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Replicate each query to every ``shard`` that ``select_shards`` returns for it."""
        outline = self.outline

        def route_batches(batches: Batches) -> Batches:
            ranges, shards = outline.value
            chunk_size = math.ceil(_ROUTE_BATCH_SIZE / max(len(shards), 1))
            for batch in batches:
                for start in range(0, batch.num_rows if len(shards) else 0, chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    query_indices, target_shards = select_shards(ranges, shards, chunk)
                    replicas = chunk.select(["query_id", "vector", "floor"]).take(
                        query_indices
                    )
                    yield replicas.append_column(
                        "shard", pa.array(target_shards, pa.int32())
                    )

        vector_type = dict(queries.dtypes)["vector"]
        return map_batches(
            queries,
            route_batches,
            f"query_id long, vector {vector_type}, floor long, shard int",
        )

    def _probe(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` hits per target shard that score at least its ``floor``."""
        outline = self.outline

        def search_shard(queries: pa.Table, annuli: pa.Table) -> pa.Table:
            return _search_shard(queries, annuli, outline.value[0].pivots, k)

        # Mitigate skew by replicating hot shards and spreading their queries across the replicas.
        hot_shards = HotKeys.of(routed_queries, ["shard"])
        join_key = hot_shards.join_key(["shard"])
        salted_queries = hot_shards.spread(routed_queries, ["shard"], by=["query_id"])
        replicated_annuli = hot_shards.copy(self.annuli, ["shard"])
        return (
            salted_queries.groupBy(*join_key)
            .cogroup(replicated_annuli.groupBy(*join_key))
            .applyInArrow(search_shard, _HITS_SCHEMA)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return df.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, int]:
    """Return the vector count, the maximum vector length and the bytes needed per component."""
    min_max_aggs = F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    count, dimensions, min_value, max_value = vectors.agg(
        F.count("*"), F.max(F.size("vector")), *map(or_zero, min_max_aggs)
    ).first()
    bits = max(max_value, ~min_value).bit_length() + 1
    return (
        count,
        dimensions or 1,
        min(size for size in _INT_TYPE_BY_BYTES if 8 * size >= bits),
    )


def _downcast_vectors(vectors: DataFrame, component_bytes: int) -> DataFrame:
    return vectors.withColumn(
        "vector", F.col("vector").cast(f"array<{_INT_TYPE_BY_BYTES[component_bytes]}>")
    )


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots by k-means, seeded with the first distinct vectors. Search is exact for any pivots."""
    distinct_indices = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    pivots = sample[distinct_indices[:num_pivots]].astype(np.float64)
    for _ in range(_PIVOT_ITERATIONS if len(sample) else 0):
        assignments = distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [
                sample[assignments == pivot].mean(axis=0)
                for pivot in np.unique(assignments)
            ]
        )
    return pivots


def _split_into_annuli(
    sorted_batch: pa.RecordBatch, dimensions: int, component_bytes: int
) -> pa.RecordBatch:
    ids, pivot, distance = (
        sorted_batch[name].to_numpy() for name in ("vec_id", "pivot", "distance")
    )
    vectors = as_matrix(sorted_batch["vector"], dimensions).astype(
        f"<i{component_bytes}"
    )
    starts = np.flatnonzero(
        (np.arange(len(pivot)) - np.searchsorted(pivot, pivot)) % _ANNULUS_ROWS == 0
    )
    return pa.record_batch(
        {
            "pivot": pivot[starts],
            "inner": distance[starts],
            "outer": np.maximum.reduceat(distance, starts),
            "energy": np.maximum.reduceat(squared_norms(vectors), starts),
            "ids": np.split(ids, starts[1:]),
            "vectors": [members.tobytes() for members in np.split(vectors, starts[1:])],
        }
    )


def _decode_vectors(buffer: pa.Buffer, count: int, dimensions: int) -> np.ndarray:
    return np.frombuffer(buffer, f"<i{buffer.size // (count * dimensions)}").reshape(
        count, dimensions
    )


def _route_to_nearest_shard(
    ranges: Annuli, shards: np.ndarray, queries: pa.RecordBatch
) -> tuple:
    pivot_distance, gap = ranges.reach(
        as_matrix(queries["vector"], ranges.pivots.shape[1])
    )
    return np.arange(queries.num_rows), shards[np.argmin(pivot_distance + gap, axis=1)]


def _route_to_candidate_shards(
    ranges: Annuli, shards: np.ndarray, queries: pa.RecordBatch
) -> tuple:
    upper_bounds = ranges.ceilings(as_matrix(queries["vector"], ranges.pivots.shape[1]))
    lower_bounds, home_shards = (
        queries[name].to_numpy()[:, None] for name in ("floor", "shard")
    )
    query_indices, range_indices = np.nonzero(
        (upper_bounds >= lower_bounds) & (shards != home_shards)
    )
    return tuple(np.unique([query_indices, shards[range_indices]], axis=1))


def _search_shard(
    queries: pa.Table, annuli: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    dimensions = pivots.shape[1]
    hits = [np.empty((0, 3), np.int64)]
    members = [
        (
            ids.values.to_numpy(),
            _decode_vectors(vectors.as_buffer(), len(ids), dimensions),
        )
        for ids, vectors in zip(annuli["ids"], annuli["vectors"])
    ]
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        chunk = queries.slice(start, _QUERY_BATCH_SIZE)
        query_arrays = (
            chunk["query_id"].to_numpy(),
            as_matrix(chunk["vector"], dimensions),
            chunk["floor"].to_numpy(),
        )
        hits.append(search(Annuli.of(pivots, annuli), members, *query_arrays, k))
    return pa.table(list(np.concatenate(hits).T), ["query_id", "vec_id", "score"])
