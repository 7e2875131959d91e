"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Only distinct fingerprints are searched, so exact duplicates add no search cost. The bits are split into
more bands than the Hamming radius, so close fingerprints match on the remaining bands and share a bucket.
Buckets are searched by bit-sliced comparison, and oversized ones are split into tiles across tasks.
Each task emits only a spanning forest of its edges, never all matching pairs. No match is missed.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.graph.components import component_labels
from askmill.llm.bit_slices import BITS, find_pairs_within_radius
from askmill.llm.texts import Batches, map_texts, map_batches, split_batch, text_bytes
from askmill.operators.joins import lookup_join, adaptive_lookup_join
from askmill.operators.ranking import top_k_per_group
from askmill.workspace import checkpoint, checkpoint_with_stats

SHINGLE_WORDS, RADIUS, SEED = 4, 4, 42
# A bucket with more fingerprints than this is split into tiles.
TILE_ROWS = 4_096

_SEARCH_BYTES = 512 * 1024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is a single shingle, and
    a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest id
    in the connected component. Null, empty and blank texts have fingerprint 0 and match like any other.
    Rows with a null id are grouped too, and a group's id is null only if all its ids are. Duplicate
    rows are preserved, and extra columns are ignored. ``tile_rows`` affects only how work is partitioned.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    with_representatives = lookup_join(
        fingerprints,
        _find_group_representatives(fingerprints, radius, tile_rows),
        ["fingerprint"],
        spread_by=["identity"],
    )
    return with_representatives.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Rows sharing that id and text are deduplicated.
    """
    representatives = (
        _find_group_representatives(
            _compute_fingerprints(docs, shingle_words), radius, tile_rows
        )
        .select("leader")
        .distinct()
    )
    keyed_docs = docs.select(
        _row_key().alias("leader"), F.struct("*").alias("document")
    )
    deduplicated = top_k_per_group(
        keyed_docs, 1, ["leader"], [F.to_json(F.col("document").dropFields("text"))]
    )
    return deduplicated.join(representatives, "leader", "semi").select("document.*")


def build_spanning_links(
    fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``source`` to ``target`` edges over the distinct ``fingerprint`` values that yield the same
    connected components as all pairs within Hamming distance ``radius``.
    """
    fingerprint_col = F.col("fingerprint")
    masks = _build_band_masks(fingerprints.count(), radius, tile_rows)
    buckets = F.array(
        *(F.xxhash64(F.lit(mask), fingerprint_col.bitwiseAND(mask)) for mask in masks)
    )
    bucketed = fingerprints.select(fingerprint_col, F.explode(buckets).alias("bucket"))

    parts_needed = F.ceil(F.count("*") / tile_rows).alias("parts")
    oversized_buckets = (
        bucketed.groupBy("bucket").agg(parts_needed).filter(F.col("parts") > 1)
    )
    num_parts = F.coalesce("parts", F.lit(1))
    replicated = adaptive_lookup_join(
        bucketed, oversized_buckets, ["bucket"], spread_by=["fingerprint"], how="left"
    ).select(
        fingerprint_col,
        "bucket",
        F.pmod(F.xxhash64(fingerprint_col), num_parts).alias("part"),
        F.explode(F.sequence(F.lit(0), num_parts - 1)).alias("other"),
    )
    tiles = replicated.groupBy(
        "bucket", F.least("part", "other"), F.greatest("part", "other")
    )
    members = (
        tiles.agg(F.collect_list(fingerprint_col).alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )

    def search_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in split_batch(batch, _SEARCH_BYTES):
                yield _build_spanning_forest(chunk["members"], radius)

    return map_batches(members, search_tiles, "source long, target long")


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to distinguish null or duplicate ids."""
    return F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed_docs = docs.select(_row_key().alias("identity"), "text")
    return checkpoint(
        map_texts(
            keyed_docs,
            text_bytes(),
            lambda text: (fingerprint(text, shingle_words),),
            "fingerprint long",
            ["identity"],
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the smallest row key in its group."""
    distinct_fingerprints = checkpoint_with_stats(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    edges = build_spanning_links(distinct_fingerprints, radius, tile_rows).withColumn(
        "weight", F.lit(1)
    )
    labels = component_labels(edges).withColumnRenamed("node", "fingerprint")
    members = checkpoint_with_stats(labels.join(distinct_fingerprints, "fingerprint"))
    representatives = members.groupBy("label").agg(F.min("first").alias("leader"))
    assignments = lookup_join(
        members, representatives, ["label"], spread_by=["fingerprint"]
    ).select("fingerprint", "leader")
    representative_col = F.coalesce("leader", "first").alias("leader")
    return distinct_fingerprints.join(assignments, "fingerprint", "left").select(
        "fingerprint", representative_col
    )


def _build_band_masks(num_fingerprints: int, radius: int, tile_rows: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match under at least one.

    More bands give more masks with more bits. The band count is just high enough for
    ``num_fingerprints`` unrelated fingerprints to keep bucket sizes well below ``tile_rows``.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must lie between 0 and {BITS - 1}.")

    def estimate_cost(num_bands: int) -> float:
        bucket_rows = num_fingerprints / 2 ** (BITS * (num_bands - radius) / num_bands)
        return math.comb(num_bands, radius) * (1 + 8 * bucket_rows / tile_rows)

    num_bands = min(range(radius + 1, BITS + 1), key=estimate_cost)
    bit_values = [*(2**bit for bit in range(BITS - 1)), -(2 ** (BITS - 1))]
    return list(
        map(
            sum,
            combinations(
                (sum(bit_values[band::num_bands]) for band in range(num_bands)),
                num_bands - radius,
            ),
        )
    )


def _build_spanning_forest(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Run union-find over the matches in these buckets and link each non-root fingerprint to its root."""
    members = buckets.flatten().to_numpy()
    distinct, node_ids = np.unique(members, return_inverse=True)
    root = np.arange(len(distinct))
    for left, right in find_pairs_within_radius(
        members.view(np.uint64), buckets.value_lengths().to_numpy(), radius
    ):
        left, right = node_ids[left], node_ids[right]
        while (needs_union := root[left] != root[right]).any():
            left = root[left[needs_union]]
            right = root[right[needs_union]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch(
        {"source": distinct[non_roots], "target": distinct[root[non_roots]]}
    )
