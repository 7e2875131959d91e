"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node selects the neighbour with the smallest hash. Its label is either that
neighbour or the node that neighbour selected, whichever has the smaller hash. The labels become the
nodes of a smaller graph. A star contracts in one step and a path to about a third of its length, so
the number of iterations is logarithmic, and each is cheaper than the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.graph.links import (
    answer_links,
    to_undirected,
    compose_labels,
    contract_by_label,
    assign_group_ids,
)
from askmill.operators.joins import HotKeys, lookup_join
from askmill.workspace import checkpoint_with_stats


def user_components(posts: DataFrame) -> DataFrame:
    """Return each post owner's connected component in the answer graph."""
    owners = posts.select(F.col("owner_user_id").alias("node")).dropna().distinct()
    return connected_components(owners, answer_links(posts)).withColumnRenamed(
        "node", "user_id"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id`` (the component's smallest node) and ``component_size``."""
    initial_labels = nodes.withColumn("label", F.col("node"))
    return assign_group_ids(
        compose_labels(initial_labels, component_labels(edges), HotKeys()), "component"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with a ``label`` that uniquely identifies its component."""
    contractions = []
    edges = checkpoint_with_stats(to_undirected(edges))
    while num_edges := edges.count():
        hot_keys = HotKeys.of(edges, ["source"], size=num_edges)
        labels = checkpoint_with_stats(
            _choose_labels(edges, hot_keys, seed=len(contractions))
        )
        contractions.append((labels, HotKeys.of(labels, ["label"], size=num_edges)))
        contracted = contract_by_label(edges, labels, hot_keys)
        edges = checkpoint_with_stats(
            contracted.filter(F.col("source") != F.col("target"))
        )

    # Later contractions are smaller, so composing them in reverse order keeps most joins cheap.
    assignments = edges.select(
        F.col("source").alias("node"), F.col("target").alias("label")
    ).limit(0)
    for labels, hot_labels in reversed(contractions):
        assignments = compose_labels(labels, assignments, hot_labels)
    return assignments


def _choose_labels(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_neighbours = (
        edges.groupBy("source")
        .agg(F.min_by("target", hash_node("target")))
        .toDF("node", "first")
    )
    two_hop = lookup_join(
        min_neighbours,
        min_neighbours.toDF("first", "second"),
        ["first"],
        spread_by=["node"],
        hot=hot_keys,
    )
    label = F.when(hash_node("first") < hash_node("second"), F.col("first")).otherwise(
        F.col("second")
    )
    return two_hop.select("node", label.alias("label"))
