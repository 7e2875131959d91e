"""Local-moving sweeps for one Louvain level. Each sweep is a single Spark job with two shuffles.

Edges stay cached in the block of their source node. Every node sends its label to its neighbours as
a candidate. Candidates are grouped by label, joined with the community's volume and scored, and the
best ones are then grouped by node. High-degree nodes (hubs) and large communities are salted across
several blocks. The result does not depend on the number of blocks.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.chance import uniform_hash_array
from askmill.graph.blocks import Blocks, ColumnArrays, SaltCounts, BlockMessage, take
from askmill.shipping import ship_library
from askmill.workspace import get_shared_folder, checkpoint_with_stats

# A node moves only if the gain, relative to its degree, exceeds floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9
_SWEEPS_PER_CHECKPOINT = 8
_LINK_COLUMNS = ("source", "target", "target_degree", "weight")
_LABEL_LIMITS = np.iinfo(np.int64)


class NodeSample(NamedTuple):
    """A deterministic sample of the nodes whose ``uniform_hash`` with ``seed`` is at most ``share``."""

    seed: int
    share: float


class SweepResult(NamedTuple):
    """Blocks of nodes, with each node's current ``label`` and best candidate label (``wish``).

    ``merit`` is modularity up to constants, as an exact integer. Among nodes that would gain from moving,
    ``movers`` counts those in the next sample, and ``luckiest`` is the smallest sampling hash.
    """

    nodes: RDD
    merit: int
    movers: int
    luckiest: float | None


class Sweeps:
    """Context manager that caches the graph of one Louvain level and runs sweeps over it.

    ``nodes`` need a ``degree``. ``edges`` need a ``target_degree`` and must be bidirectional, without self-loops.
    """

    def __init__(
        self, nodes: DataFrame, edges: DataFrame, blocks: Blocks, total_weight: int
    ):
        self._spark = nodes.sparkSession
        self._blocks = blocks
        self._total_weight = total_weight
        get_shared_folder(self._spark)
        ship_library(self._spark)
        nodes = nodes.select("node", "degree")
        hubs = blocks.lanes(
            nodes.filter(F.col("degree") > blocks.rows).collect()
            if blocks.count > 1
            else []
        )
        self._hubs = self._large = hubs
        self._links = blocks.load(
            edges.select(*_LINK_COLUMNS),
            partial(blocks.spread, key="source", by="target", lanes=hubs),
        ).mapValues(lambda rows: take(rows, np.argsort(rows["source"])))
        self._nodes = blocks.load(nodes, partial(blocks.copy, key="node", lanes=hubs))
        self._cached: list[RDD] = []
        self.count = 0

    def __enter__(self) -> "Sweeps":
        self._links = _checkpoint_messages(self._links)
        return self

    def __exit__(self, *error) -> None:
        for rdd in [self._links, *self._cached]:
            rdd.unpersist()

    def start(self, draw: NodeSample) -> SweepResult:
        """Evaluate the initial assignment, with each node in a singleton community."""
        return self._assess(self._nodes, _init_singleton_labels, draw)

    def move(
        self, result: SweepResult, move_sample: NodeSample, draw: NodeSample
    ) -> SweepResult:
        """Move the nodes in ``move_sample`` and re-evaluate. Unpersist all earlier sweeps except ``result``."""
        for rdd in self._cached:
            if rdd is not result.nodes:
                rdd.unpersist()
        self._cached = [result.nodes]
        return self._assess(result.nodes, partial(_apply_moves, move_sample), draw)

    def draw_again(self, result: SweepResult, draw: NodeSample) -> SweepResult:
        """Recompute the statistics for a new sample, keeping the same candidate moves."""
        sample_stats = result.nodes.map(
            partial(_count_sampled_moves, self._blocks, draw)
        ).collect()
        return SweepResult(
            result.nodes, result.merit, *_merge_sample_stats(sample_stats)
        )

    def labels(self, result: SweepResult) -> DataFrame:
        """Return each ``node`` with its current ``label``."""
        rows = result.nodes.flatMap(partial(_iter_node_labels, self._blocks))
        return checkpoint_with_stats(
            self._spark.createDataFrame(
                rows, "node BIGINT, label BIGINT", verifySchema=False
            )
        )

    def _assess(
        self,
        nodes: RDD,
        assign_labels: Callable[[ColumnArrays], ColumnArrays],
        draw: NodeSample,
    ) -> SweepResult:
        blocks = self._blocks
        labelled_graph = blocks.gather(self._links.union(nodes)).mapValues(
            assign_labels
        )
        candidates = blocks.gather(
            labelled_graph.flatMap(partial(_send_labels, blocks, self._large))
        )
        scored = blocks.gather(
            candidates.flatMap(
                partial(_score_candidates, blocks, self._hubs, self._total_weight)
            )
        )
        best_labels = scored.mapValues(_choose_best_labels).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._cached.append(best_labels)
        self.count += 1
        modularity_terms, block_salt_counts, sample_stats = zip(
            *best_labels.map(
                partial(_summarise_block, blocks, self._total_weight, draw)
            ).collect()
        )
        if self.count % _SWEEPS_PER_CHECKPOINT == 0:
            best_labels = _checkpoint_messages(best_labels)
            self._cached.append(best_labels)
            # Shuffle cleanup stops at cached RDDs, so earlier sweeps need a separate call.
            nodes.cleanShuffleDependencies()
        self._large = {
            label: count
            for salt_counts in block_salt_counts
            for label, count in salt_counts.items()
        }
        return SweepResult(
            best_labels, sum(modularity_terms), *_merge_sample_stats(sample_stats)
        )


def _checkpoint_messages(messages: RDD) -> RDD:
    """Cache and checkpoint the messages, then clean up their upstream shuffle files."""
    checkpointed = messages.mapValues(dict).persist(StorageLevel.MEMORY_AND_DISK)
    checkpointed.checkpoint()
    checkpointed.count()
    messages.cleanShuffleDependencies()
    return checkpointed


def _send_labels(
    blocks: Blocks, large: SaltCounts, parcel: BlockMessage
) -> Iterator[BlockMessage]:
    """Send each node's label to its neighbours and to itself, and add its degree to its community's volume."""
    _, rows = parcel
    owned = _get_owned_nodes(blocks, parcel, "node", "degree", "label")
    yield from blocks.copy(
        {"community": owned["label"], "volume": owned["degree"]}, "community", large
    )
    self_candidates = owned | {
        "ties": np.zeros_like(owned["node"]),
        "is_current": np.ones(len(owned["node"]), bool),
    }
    yield from blocks.spread(self_candidates, "label", "node", large)
    if "source" in rows:
        neighbour_candidates = {
            "node": rows["target"],
            "degree": rows["target_degree"],
            "label": rows["label"][_find_indices(rows["source"], rows["node"])],
            "ties": rows["weight"],
            "is_current": np.zeros(len(rows["source"]), bool),
        }
        yield from blocks.spread(neighbour_candidates, "label", "node", large)


def _score_candidates(
    blocks: Blocks, hubs: SaltCounts, total_weight: int, parcel: BlockMessage
) -> Iterator[BlockMessage]:
    """Score a block's candidate labels, send each node its best one, and emit the block's partial aggregates."""
    block_id, rows = parcel
    if "node" not in rows:
        return
    labels, label_indices = np.unique(
        np.concatenate([rows["community"], rows["label"]]), return_inverse=True
    )
    community_indices, candidate_indices = np.split(
        label_indices, [len(rows["community"])]
    )
    volumes = np.zeros_like(labels)
    np.add.at(volumes, community_indices, rows["volume"])

    order, starts = _group_indices(
        np.unique(rows["node"], return_inverse=True)[1] * len(labels)
        + candidate_indices
    )
    first_indices = order[starts]
    node, degree, label = (
        rows[name][first_indices] for name in ("node", "degree", "label")
    )
    edge_weight = np.add.reduceat(rows["ties"][order], starts)
    volume = volumes[candidate_indices[first_indices]]
    is_current = np.logical_or.reduceat(rows["is_current"][order], starts)
    # The current community's volume includes the node itself. Correct for that so staying is not penalised.
    self_correction = np.where(
        is_current, degree * (degree / total_weight + _ROUNDING_TOLERANCE), 0
    )
    candidates = {
        "node": node,
        "degree": degree,
        "label": np.where(is_current, label, _LABEL_LIMITS.min),
        "wish": label,
        "score": edge_weight - degree * (volume / total_weight) + self_correction,
    }
    yield from blocks.copy(_best_per_node(candidates), "node", hubs)

    is_large = (volumes > blocks.rows) & (blocks.count > 1)
    partial_aggregates = {
        "inside": edge_weight[is_current].sum(keepdims=True),
        "expected": np.array(
            [degree[is_current].astype(object) @ volume[is_current].astype(object)],
            object,
        ),
        "large": np.column_stack([labels[is_large], volumes[is_large]]),
    }
    yield block_id, partial_aggregates


def _choose_best_labels(rows: ColumnArrays) -> ColumnArrays:
    candidates = {
        name: rows.get(name, np.empty(0, np.int64))
        for name in ("node", "degree", "label", "wish", "score")
    }
    best_labels = rows | _best_per_node(
        take(candidates, np.argsort(candidates["node"], kind="stable"))
    )
    del best_labels["score"]
    return best_labels


def _best_per_node(candidates: ColumnArrays) -> ColumnArrays:
    """Return each node's top-scoring candidate, breaking ties by smallest ``wish``. Input must be sorted by node."""
    starts = _group_starts(candidates["node"])
    max_score = np.maximum.reduceat(candidates["score"], starts)
    is_best = candidates["score"] == np.repeat(
        max_score, np.diff(starts, append=len(candidates["node"]))
    )
    return {
        "node": candidates["node"][starts],
        "degree": candidates["degree"][starts],
        "label": np.maximum.reduceat(candidates["label"], starts),
        "wish": np.minimum.reduceat(
            np.where(is_best, candidates["wish"], _LABEL_LIMITS.max), starts
        ),
        "score": max_score,
    }


def _summarise_block(
    blocks: Blocks, total_weight: int, draw: NodeSample, parcel: BlockMessage
) -> tuple[int, SaltCounts, tuple]:
    _, rows = parcel
    modularity_term = total_weight * int(sum(rows.get("inside", []))) - sum(
        rows.get("expected", [])
    )
    return (
        modularity_term,
        blocks.lanes(rows.get("large", [])),
        _count_sampled_moves(blocks, draw, parcel),
    )


def _count_sampled_moves(
    blocks: Blocks, draw: NodeSample, parcel: BlockMessage
) -> tuple[int, float | None]:
    owned = _get_owned_nodes(blocks, parcel, "node", "label", "wish")
    hashes = uniform_hash_array(
        owned["node"][owned["wish"] != owned["label"]], draw.seed
    )
    return int((hashes <= draw.share).sum()), (
        float(hashes.min()) if len(hashes) else None
    )


def _merge_sample_stats(
    stats: Sequence[tuple[int, float | None]],
) -> tuple[int, float | None]:
    return sum(num_moves for num_moves, _ in stats), min(
        (min_hash for _, min_hash in stats if min_hash is not None), default=None
    )


def _init_singleton_labels(rows: ColumnArrays) -> ColumnArrays:
    return rows | {"label": rows["node"]}


def _apply_moves(draw: NodeSample, rows: ColumnArrays) -> ColumnArrays:
    return rows | {
        "label": np.where(
            uniform_hash_array(rows["node"], draw.seed) <= draw.share,
            rows["wish"],
            rows["label"],
        )
    }


def _iter_node_labels(
    blocks: Blocks, parcel: BlockMessage
) -> Iterator[tuple[int, int]]:
    owned = _get_owned_nodes(blocks, parcel, "node", "label")
    return zip(owned["node"].tolist(), owned["label"].tolist())


def _get_owned_nodes(
    blocks: Blocks, parcel: BlockMessage, *columns: str
) -> ColumnArrays:
    """Return ``columns`` for the nodes this block owns, excluding replicas of hubs owned by other blocks."""
    block_id, rows = parcel
    return take(
        {name: rows[name] for name in columns}, blocks.home(rows["node"]) == block_id
    )


def _find_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    order = np.argsort(lookup_keys, kind="stable")
    return order[np.searchsorted(lookup_keys[order], keys)]


def _group_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return order, _group_starts(keys[order])


def _group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
