"""Tests for the graph algorithms against plain Python and NumPy reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from askmill.functions.chance import uniform_hash, uniform_hash_array
from askmill.graph.authority import pagerank
from askmill.graph.blocks import Blocks
from askmill.graph.communities import louvain
from askmill.graph.components import connected_components
from askmill.graph.distances import find_nearest_source
from askmill.graph.links import Adjacency, to_undirected
from askmill.graph.sweeps import Sweeps
from askmill.plans.duckdb_sql import TOP_USERS_BY_VIEWS
from askmill.registry import JOBS, JOBS_BY_PACKAGE
from askmill.workspace import checkpoint
from tests.support import (
    assert_rows,
    connect_duckdb,
    simulate_executor_loss,
    collect_rows,
    table,
)

EDGES_SCHEMA = "source BIGINT, target BIGINT, weight BIGINT"
ANSWER_EDGES_SQL = """
SELECT question.owner_user_id, answer.owner_user_id, count(*)
FROM posts AS answer JOIN posts AS question ON question.id = answer.parent_id
WHERE answer.post_type_id = 2 AND question.post_type_id = 1
  AND question.owner_user_id <> answer.owner_user_id
GROUP BY ALL
"""


@pytest.fixture
def links(site_folder):
    return connect_duckdb(site_folder).sql(ANSWER_EDGES_SQL).fetchall()


def reference_pagerank(edges, damping=0.85):
    node_index = {
        node: i
        for i, node in enumerate(
            {endpoint for *endpoints, _ in edges for endpoint in endpoints}
        )
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
            ),
        )
    )


def reference_distances(start, edges):
    neighbours = defaultdict(set)
    for source, target, _ in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_authority_rank_matches_reference_pagerank(spark, site_folder, links):
    rows = collect_rows(JOBS["user_authority_rank"](spark, site_folder))
    assert {user: rank for user, rank, _ in rows} == pytest.approx(
        reference_pagerank(links), rel=1e-6
    )
    assert sum(rank for _, rank, _ in rows) == pytest.approx(1, abs=1e-12)
    answers_by_user = Counter(
        target for _, target, weight in links for _ in range(weight)
    )
    assert all(answer_count == answers_by_user[user] for user, _, answer_count in rows)


def test_pagerank_converges_with_closed_cycles_and_dangling_nodes(spark):
    cycles = [
        (10 * size + n, 10 * size + (n + 1) % size, 1)
        for size in (2, 3, 4, 5)
        for n in range(size)
    ]
    edges = [
        *cycles,
        (1, 20, 5),
        (1, 30, 1),
        (1, 40, 2),
        (2, 50, 1),
        (2, 3, 1),
        (4, 1, 1),
    ]
    ranks = dict(
        collect_rows(pagerank(table(spark, EDGES_SCHEMA, edges)).select("node", "rank"))
    )
    assert ranks == pytest.approx(reference_pagerank(edges), rel=1e-6)


def test_components_match_bfs_from_every_user(spark, site_folder, links):
    owners = connect_duckdb(site_folder).sql(
        "SELECT DISTINCT owner_user_id FROM posts WHERE owner_user_id NOT NULL"
    )
    expected = {}
    for (owner,) in sorted(owners.fetchall()):
        if owner not in expected:
            members = reference_distances(owner, links)
            expected |= {member: (member, owner, len(members)) for member in members}
    assert_rows(JOBS["user_components"](spark, site_folder), expected.values())


def test_long_chain_is_single_component(spark):
    chain = table(spark, EDGES_SCHEMA, [(a, b, 1) for a, b in pairwise(range(3000))])
    components = connected_components(spark.range(-1, 3000).toDF("node"), chain)
    assert_rows(components, [(-1, -1, 1), *((node, 0, 3000) for node in range(3000))])


def test_hops_match_bfs_from_every_top_author(spark, site_folder, links):
    candidates = defaultdict(list)
    for author, *_ in connect_duckdb(site_folder).sql(TOP_USERS_BY_VIEWS).fetchall():
        for user, hops in reference_distances(author, links).items():
            candidates[user].append((user, hops, author))
    assert_rows(
        JOBS["hops_from_top_authors"](spark, site_folder), map(min, candidates.values())
    )


def test_nearest_source_breaks_ties_by_smallest_id(spark):
    chain = table(spark, EDGES_SCHEMA, [(a, b, 1) for a, b in pairwise(range(71))])
    distances = find_nearest_source(
        chain, table(spark, "node BIGINT", [(70,), (0,), (99,)])
    )
    expected = [min((node, node, 0), (node, 70 - node, 70)) for node in range(71)]
    assert_rows(distances, [*expected, (99, 0, 99)])


def test_bfs_prunes_edges_to_visited_nodes(spark, as_if_huge, monkeypatch):
    edge_counts = []

    def adjacency_spy(edges, hubs):
        edge_counts.append(edges.count())
        return Adjacency(edges, hubs)

    monkeypatch.setattr("askmill.graph.distances.Adjacency", adjacency_spy)
    star = [(0, node, 1) for node in range(100, 600)]
    chain = [(a, b, 1) for a, b in pairwise(range(13))]
    distances = find_nearest_source(
        table(spark, EDGES_SCHEMA, star + chain), table(spark, "node BIGINT", [(0,)])
    )
    assert_rows(
        distances,
        [
            *((node, node, 0) for node in range(13)),
            *((node, 1, 0) for _, node, _ in star),
        ],
    )
    assert edge_counts == [1024, 5]


def test_louvain_recovers_planted_communities_connected_by_hub(spark, as_if_huge):
    rng = random.Random(2)
    groups = [range(start, start + 12) for start in (100, 200, 300, 400)]
    internal_edges = [
        (a, b, 1)
        for group in groups
        for a, b in combinations(group, 2)
        if rng.random() < 0.7
    ]
    hub_edges = [(0, node, 1) for group in groups for node in group]
    labels = dict(
        collect_rows(
            louvain(
                checkpoint(
                    to_undirected(
                        table(spark, EDGES_SCHEMA, internal_edges + hub_edges)
                    )
                )
            )
        )
    )
    label_sets = [{labels[node] for node in group} for group in groups]
    assert [len(label_set) for label_set in label_sets] == [1, 1, 1, 1] and len(
        set.union(*label_sets)
    ) == 4


def make_ring_with_hub(spark):
    ring = [(node, node % 60 + 1, 1 + node % 3) for node in range(1, 61)]
    return checkpoint(
        to_undirected(
            table(
                spark,
                EDGES_SCHEMA,
                [*ring, *((-(2**63), node, 2) for node in range(30, 180))],
            )
        )
    )


def test_louvain_spark_job_count_is_bounded(spark):
    rng, sc = random.Random(5), spark.sparkContext
    edge_rows = [
        (a, b, 1) for a, b in combinations(range(150), 2) if rng.random() < 0.04
    ]
    edges = checkpoint(to_undirected(table(spark, EDGES_SCHEMA, edge_rows)))
    sc.setLocalProperty("spark.jobGroup.id", "sweeps")
    try:
        louvain(edges)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("sweeps")) < 160


def test_communities_are_unaffected_by_partitioning_or_executor_loss(
    spark, monkeypatch
):
    edges = make_ring_with_hub(spark)
    expected = collect_rows(louvain(edges))
    original_move = Sweeps.move

    def move_with_executor_loss(sweeps, *args):
        if sweeps.count in (2, 3):
            simulate_executor_loss(spark)
        return original_move(sweeps, *args)

    monkeypatch.setattr("askmill.graph.blocks.SMALL_BLOCK_ROWS", 90)
    monkeypatch.setattr("askmill.graph.sweeps._SWEEPS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(Sweeps, "move", move_with_executor_loss)
    assert_rows(louvain(edges), expected)


def test_hub_edges_are_distributed_evenly_across_replica_blocks():
    blocks = Blocks(count=16, rows=1000)
    salt_counts = blocks.lanes([(7, 8000)])
    edges_by_block = dict(
        blocks.spread(
            {"source": np.full(8000, 7), "target": np.arange(8000)},
            "source",
            "target",
            salt_counts,
        )
    )
    assert (
        edges_by_block.keys()
        == dict(blocks.copy({"node": np.array([7])}, "node", salt_counts)).keys()
    )
    assert len(edges_by_block) == 8 and all(
        800 < len(edges["target"]) < 1200 for edges in edges_by_block.values()
    )


def test_uniform_hash_matches_between_numpy_and_spark(spark):
    keys = [-(2**63), -1, 0, 5, 2**63 - 1]
    seed = -(2**40)
    hashed_df = table(spark, "node BIGINT", zip(keys)).select(
        "node", uniform_hash("node", seed)
    )
    assert dict(collect_rows(hashed_df)) == dict(
        zip(keys, uniform_hash_array(np.array(keys), seed))
    )


def test_most_answers_are_within_communities(spark, samples):
    folder = str(samples / "sf0.01")
    edges = connect_duckdb(folder).sql(ANSWER_EDGES_SQL).fetchall()
    rows = JOBS["user_communities"](spark, folder).collect()
    labels = {row.user_id: row.community_id for row in rows}
    assert len(rows) == len(labels) and set(labels) == {
        endpoint for *endpoints, _ in edges for endpoint in endpoints
    }
    sizes = Counter(labels.values())
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    assert all(
        labels[community_id] == community_id <= user
        for user, community_id in labels.items()
    )

    total_weight = sum(weight for *_, weight in edges)
    internal_weight = sum(
        weight for source, target, weight in edges if labels[source] == labels[target]
    )
    volumes = Counter(row.community_id for row in rows for _ in range(row.answer_links))
    assert (volumes.total(), sum(row.inside_links for row in rows)) == (
        2 * total_weight,
        2 * internal_weight,
    )
    assert internal_weight / total_weight > 2 / 3
    assert (
        internal_weight / total_weight
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > 0.6
    )

    # Check convergence: merging any two communities must not increase modularity.
    pair_weights = Counter()
    for source, target, weight in edges:
        pair_weights[frozenset((labels[source], labels[target]))] += weight
    assert all(
        2 * total_weight * pair_weights[frozenset((a, b))] <= volumes[a] * volumes[b]
        for a, b in combinations(sizes, 2)
    )


@pytest.mark.parametrize("job", JOBS_BY_PACKAGE["graph"])
def test_graph_job_returns_no_rows_for_empty_site(spark, empty_folder, job):
    assert JOBS[job](spark, empty_folder).isEmpty()
