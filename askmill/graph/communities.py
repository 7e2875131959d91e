"""Community detection using the Louvain method (Blondel et al., 2008) with parallel node moves.

Nodes move to the neighbouring community with the largest modularity gain. The communities are then
contracted into the nodes of a smaller graph, until no move improves modularity. Unlike label
propagation, this stops a few high-degree users from collapsing the graph into one community.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import or_zero
from askmill.graph.blocks import Blocks
from askmill.graph.links import (
    answer_links,
    to_undirected,
    compose_labels,
    contract_by_label,
    assign_group_ids,
    with_endpoint_labels,
)
from askmill.graph.sweeps import SweepResult, NodeSample, Sweeps
from askmill.operators.joins import HotKeys, lookup_join
from askmill.workspace import checkpoint, collect_scalar, checkpoint_with_stats

log = logging.getLogger(__name__)

# Move only a fraction of the nodes per sweep, or neighbours would swap communities indefinitely.
_MOVE_FRACTION = 0.6


def user_communities(posts: DataFrame, *, seed: int = 0) -> DataFrame:
    """Assign a community to every user who answered, or was answered by, another user.

    ``community_id`` is the community's smallest user id. ``answer_links`` counts the answers that
    the user gave or received, and ``inside_links`` counts those within the user's community.
    """
    edges = checkpoint_with_stats(to_undirected(answer_links(posts)))
    is_internal = F.col("source_label") == F.col("target_label")
    node_stats = (
        with_endpoint_labels(
            edges, louvain(edges, seed=seed), HotKeys.of(edges, ["source"])
        )
        .groupBy(F.col("source").alias("node"), F.col("source_label").alias("label"))
        .agg(
            F.sum("weight").alias("answer_links"),
            or_zero(F.sum(F.when(is_internal, F.col("weight")))).alias("inside_links"),
        )
    )
    return assign_group_ids(node_stats, "community").select(
        F.col("node").alias("user_id"),
        "community_id",
        "community_size",
        "answer_links",
        "inside_links",
    )


def louvain(edges: DataFrame, *, seed: int = 0) -> DataFrame:
    """Return the community ``label`` of each ``node``, given checkpointed bidirectional edges.

    Each level runs sweeps while modularity improves. The algorithm stops at the first level with no
    improvement, when no two communities would gain from merging. Node ids and weights must be integers.
    """
    total_weight = collect_scalar(edges, F.sum("weight"))
    nodes = _compute_node_weights(edges)
    assignments = nodes.select("node", F.col("node").alias("label"))
    if not total_weight:
        return assignments
    num_users = num_nodes = nodes.count()
    for level in count():
        # The node count is an upper bound on both edges per node and members per community.
        hot_keys = HotKeys.of(edges, ["source"], size=num_nodes)
        labels = _move_nodes(nodes, edges, hot_keys, total_weight, hash((seed, level)))
        if labels is None:
            return assignments
        assignments = checkpoint_with_stats(
            compose_labels(
                assignments, labels, HotKeys.of(assignments, ["label"], size=num_users)
            )
        )
        edges = checkpoint_with_stats(contract_by_label(edges, labels, hot_keys))
        nodes = _compute_node_weights(edges)
        num_nodes = nodes.count()
        log.info("Level %d leaves %d communities", level, num_nodes)


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    self_loop_weight = or_zero(
        F.sum(F.when(F.col("source") == F.col("target"), F.col("weight")))
    )
    by_node = edges.groupBy(F.col("source").alias("node"))
    return checkpoint(
        by_node.agg(F.sum("weight").alias("degree"), self_loop_weight.alias("inside"))
    )


def _move_nodes(
    nodes: DataFrame, edges: DataFrame, hot_keys: HotKeys, total_weight: int, seed: int
) -> DataFrame | None:
    """Run local moving from singleton communities. Return the labels, or None if no move improves modularity."""
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    target_degrees = nodes.select(
        F.col("node").alias("target"), F.col("degree").alias("target_degree")
    )
    edges_with_degree = lookup_join(
        non_loop_edges, target_degrees, ["target"], spread_by=["source"], hot=hot_keys
    )
    with Sweeps(nodes, edges_with_degree, Blocks.of(edges), total_weight) as sweeps:
        best = _optimise_modularity(sweeps, seed)
        log.info("Modularity stopped rising after %d sweeps", sweeps.count)
        return sweeps.labels(best) if best else None


def _optimise_modularity(sweeps: Sweeps, seed: int) -> SweepResult | None:
    """Repeatedly move a sample of nodes to their best communities while modularity improves.

    Until the first improvement, a failed sweep is retried with a smaller sample, down to a single
    node, whose move is guaranteed to improve modularity.
    """
    sample = NodeSample(hash((seed, 0)), _MOVE_FRACTION)
    has_improved = False
    best = sweeps.start(sample)
    while best.luckiest is not None:
        move_sample = NodeSample(sample.seed, max(sample.share, best.luckiest))
        sample = NodeSample(hash((seed, sweeps.count)), sample.share)
        candidate = sweeps.move(best, move_sample, sample)
        if candidate.merit > best.merit:
            best, has_improved = candidate, True
        elif has_improved or best.movers <= 1:
            break
        else:
            sample = NodeSample(sample.seed, sample.share / 2)
            best = sweeps.draw_again(best, sample)
    return best if has_improved else None
