"""Shortest-path distances using multi-source breadth-first search (BFS)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.graph.links import Adjacency, answer_links, to_undirected
from askmill.operators.joins import HotKeys, lookup_join
from askmill.operators.reshape import union_tables
from askmill.plans.core import top_users_by_views
from askmill.workspace import checkpoint, checkpoint_with_stats

# After this many hops, merge the completed levels into one checkpoint and prune their outgoing edges.
_HOPS_PER_ROUND = 10


def hops_from_top_authors(
    posts: DataFrame, users: DataFrame, *, num_authors: int = 10
) -> DataFrame:
    """Return each reachable user's nearest top author (ranked by views) and the distance in hops."""
    sources = top_users_by_views(users, posts, limit=num_authors).select(
        F.col("id").alias("node")
    )
    return find_nearest_source(answer_links(posts), sources).toDF(
        "user_id", "hops", "nearest_author_id"
    )


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``hops`` to the ``nearest`` source, breaking ties by smallest id.

    Edges are treated as undirected, so a neighbour of the frontier is unvisited unless it is in the
    current or previous level, and the search never needs the full visited set. Edges from visited nodes
    are pruned periodically, so traversing a long path does not keep rescanning the rest of the graph.
    """
    frontier = recently_visited = checkpoint_with_stats(
        sources.select("node", F.lit(0).alias("hops"), F.col("node").alias("nearest"))
    )
    remaining_edges = checkpoint(to_undirected(edges).drop("weight"))
    visited = []
    hot_keys = HotKeys.of(remaining_edges, ["source"])
    while True:
        levels = []
        with Adjacency(remaining_edges, hot_keys) as adjacency:
            while len(levels) < _HOPS_PER_ROUND:
                levels.append(frontier)
                frontier = _expand_frontier(adjacency.send(frontier), recently_visited)
                if frontier.isEmpty():
                    return union_tables([*visited, *levels])
                recently_visited = levels[-1].union(frontier)
        visited.append(checkpoint_with_stats(union_tables(levels).hint("rebalance")))
        expanded_nodes = visited[-1].select(F.col("node").alias("source"))
        remaining_edges = checkpoint_with_stats(
            lookup_join(
                remaining_edges,
                expanded_nodes,
                ["source"],
                spread_by=["target"],
                how="anti",
                hot=hot_keys,
            )
        )


def _expand_frontier(messages: DataFrame, recently_visited: DataFrame) -> DataFrame:
    by_target = messages.groupBy(F.col("target").alias("node"))
    candidates = by_target.agg(
        (F.min("hops") + 1).alias("hops"), F.min("nearest").alias("nearest")
    )
    return checkpoint_with_stats(candidates.join(recently_visited, "node", "anti"))
