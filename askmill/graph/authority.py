"""User authority scores from weighted PageRank on the asker-to-answerer graph."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.graph.links import Adjacency, answer_links, build_self_loops
from askmill.operators.joins import HotKeys, with_group_totals
from askmill.workspace import checkpoint, collect_scalar

log = logging.getLogger(__name__)

# Iterations between checkpoints. Six is a multiple of the common closed cycle lengths.
_STEPS = 6


def user_authority_rank(posts: DataFrame, *, damping: float = 0.85) -> DataFrame:
    """Compute ``authority`` for each user in the graph, using PageRank on asker-to-answerer edges."""
    return pagerank(answer_links(posts), damping=damping).toDF(
        "user_id", "authority", "answers_given"
    )


def pagerank(
    edges: DataFrame, *, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Return each ``node`` with its weighted PageRank ``rank`` and ``weight_in``. Ranks sum to 1.

    Dangling nodes (no outgoing edges) distribute their rank uniformly. That only scales the solution
    of ``rank = 1 + damping * inflow``, so this simpler equation is iterated and the result normalised.
    Iteration stops when no rank's relative change between checkpoints exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}.")
    edges = checkpoint(edges)
    hot_keys = HotKeys.of(edges, ["source"])
    nodes = checkpoint(_sum_incoming_weights(edges))
    with_out_weight = with_group_totals(
        edges, ["source"], {"out": F.sum("weight")}, spread_by=["target"], hot=hot_keys
    )
    transitions = with_out_weight.select(
        "source", "target", (damping * F.col("weight") / F.col("out")).alias("weight")
    )

    rank, prev_rank = F.col("rank"), F.col("earlier")
    target_node = F.col("target").alias("node")
    update_exprs = [
        (1 + F.sum(rank * F.col("weight"))).alias("rank"),
        F.max(F.when(F.col("source") == F.col("target"), prev_rank)).alias("earlier"),
    ]
    slowest_rate = damping**_STEPS

    state = nodes.select("node", F.lit(1.0).alias("rank"))
    prev_delta = None
    has_extrapolated = False
    with Adjacency(transitions.union(build_self_loops(nodes)), hot_keys) as adjacency:
        for iterations in count(_STEPS, _STEPS):
            state = state.withColumn("earlier", rank)
            for _ in range(_STEPS):
                state = adjacency.send(state).groupBy(target_node).agg(*update_exprs)
            state = checkpoint(state)
            delta = collect_scalar(state, F.max(F.abs(rank - prev_rank) / rank)) or 0.0
            log.info("PageRank changes by %.1e after %d steps", delta, iterations)
            if delta <= tolerance:
                break
            if (
                prev_delta
                and delta > 0.7 * slowest_rate * prev_delta
                and not has_extrapolated
            ):
                # Users who answer only each other converge at exactly the slowest rate. Sum the rest of
                # that geometric series to converge sooner (power extrapolation, Haveliwala et al., 2003).
                extrapolated_rank = rank + (rank - prev_rank) * slowest_rate / (
                    1 - slowest_rate
                )
                state, has_extrapolated = (
                    state.withColumn("rank", F.greatest(extrapolated_rank, F.lit(1.0))),
                    True,
                )
            prev_delta = delta

    total_rank = collect_scalar(state, F.sum(rank))
    return state.select("node", (rank / total_rank).alias("rank")).join(nodes, "node")


def _sum_incoming_weights(edges: DataFrame) -> DataFrame:
    sources = edges.select(F.col("source").alias("node"), F.lit(0).alias("weight"))
    endpoints = sources.union(edges.select("target", "weight"))
    return endpoints.groupBy("node").agg(F.sum("weight").alias("weight_in"))
