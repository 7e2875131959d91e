"""Edge construction and message passing for the user graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askmill.operators.joins import SALT_COLUMN, HotKeys, lookup_join, with_group_totals
from askmill.operators.reshape import fan_out
from askmill.plans import steps
from askmill.session import shuffle_partitions
from askmill.workspace import checkpoint


def answer_links(posts: DataFrame) -> DataFrame:
    """Build directed edges from askers to answerers, weighted by answer count and excluding self-answers."""
    answers = steps.select_answers(posts).select(
        "post_id", "answer_id", F.col("owner_user_id").alias("target")
    )
    askers = steps.select_questions(posts).select(
        "post_id", F.col("owner_user_id").alias("source")
    )
    return (
        lookup_join(answers, askers, ["post_id"], spread_by=["answer_id"])
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each connected pair once per direction, with the weights of both directions summed."""
    source, target = F.col("source"), F.col("target")
    endpoints = fan_out(
        [{"source": source, "target": target}, {"source": target, "target": source}]
    )
    by_pair = edges.select(endpoints, "weight").groupBy("source", "target")
    return by_pair.agg(F.sum("weight").alias("weight"))


def build_self_loops(nodes: DataFrame) -> DataFrame:
    """Build a zero-weight self-loop for each node so that it receives its own messages."""
    node = F.col("node")
    return nodes.select(
        node.alias("source"), node.alias("target"), F.lit(0).alias("weight")
    )


def with_endpoint_labels(
    edges: DataFrame, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add each endpoint's ``label`` to bidirectional edges as ``source_label`` and ``target_label``."""
    for endpoint, opposite in [("source", "target"), ("target", "source")]:
        endpoint_labels = labels.select(
            F.col("node").alias(endpoint), F.col("label").alias(f"{endpoint}_label")
        )
        edges = lookup_join(
            edges, endpoint_labels, [endpoint], spread_by=[opposite], hot=hot_keys
        )
    return edges


def contract_by_label(
    edges: DataFrame, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Contract the graph to one node per label. Edges within a label become a single self-loop."""
    endpoints = [
        F.col(f"{endpoint}_label").alias(endpoint) for endpoint in ("source", "target")
    ]
    return (
        with_endpoint_labels(edges, labels, hot_keys)
        .groupBy(*endpoints)
        .agg(F.sum("weight").alias("weight"))
    )


def compose_labels(
    labels: DataFrame, next_labels: DataFrame, hot_labels: HotKeys
) -> DataFrame:
    """Remap each label by looking it up as a node in ``next_labels``. Unmatched labels are unchanged."""
    label_mapping = next_labels.select(
        F.col("node").alias("label"), F.col("label").alias("later_label")
    )
    joined = lookup_join(
        labels, label_mapping, ["label"], spread_by=["node"], how="left", hot=hot_labels
    )
    return joined.select("node", F.coalesce("later_label", "label").alias("label"))


def assign_group_ids(assignments: DataFrame, prefix: str) -> DataFrame:
    """Replace ``label`` with ``<prefix>_id`` (the group's smallest node) and ``<prefix>_size``."""
    aggregations = {f"{prefix}_id": F.min("node"), f"{prefix}_size": F.count("*")}
    return with_group_totals(
        checkpoint(assignments), ["label"], aggregations, spread_by=["node"]
    ).drop("label")


class Adjacency:
    """Context manager that caches edges, partitioned and sorted for a sort-merge join on ``source``.

    The edges are shuffled and sorted once, with hot keys salted across several tasks. Each iteration
    of an algorithm then shuffles only its per-node values. Pass checkpointed edges so that lost
    cache partitions are cheap to recompute.
    """

    def __init__(self, edges: DataFrame, hot_keys: HotKeys | None = None):
        self._hubs = hot_keys or HotKeys.of(edges, ["source"])
        self._key = self._hubs.join_key(["source"])
        salted_edges = self._hubs.spread(edges, ["source"], by=["target"])
        num_partitions = shuffle_partitions(edges.sparkSession)
        self._links = salted_edges.repartition(
            num_partitions, *self._key
        ).sortWithinPartitions(*self._key)

    def __enter__(self) -> "Adjacency":
        self._links.persist().count()
        return self

    def __exit__(self, *error) -> None:
        self._links.unpersist()

    def send(self, node_values: DataFrame) -> DataFrame:
        """Return the outgoing edges of each ``node`` in ``node_values``, joined with that node's columns."""
        senders = self._hubs.copy(
            node_values.withColumnRenamed("node", "source"), ["source"]
        )
        return self._links.hint("merge").join(senders, self._key).drop(SALT_COLUMN)
