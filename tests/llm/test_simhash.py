"""Tests for SimHash near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from askmill.llm import jobs
from askmill.llm.bit_slices import find_pairs_within_radius
from askmill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_spanning_links,
)
from tests.llm.corpus import EDGE_CASE_ROWS, split_words
from tests.support import assert_rows, collect_rows, table


def reference_fingerprint(text):
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def reference_clusters(fingerprints, radius):
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= radius
        ],
    )


def generate_fingerprint_chains(seed, num_chains, num_steps):
    """Generate chains in which consecutive fingerprints have a Hamming distance of at most six."""
    rng, fingerprints = random.Random(seed), []
    for _ in range(num_chains):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(num_steps):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
            )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 31])
def test_bit_slices_find_exact_pairs_within_radius_per_bucket(radius):
    fingerprints = generate_fingerprint_chains(radius, 3, 99)
    sizes = [1, 63, 64, 2, 129, 41]
    bucket_ids = np.repeat(range(len(sizes)), sizes)
    actual = [
        pair
        for batch in find_pairs_within_radius(
            np.array(fingerprints, np.uint64), np.array(sizes), radius
        )
        for pair in zip(*batch)
    ]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if bucket_ids[a] == bucket_ids[b]
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "tile_rows", [16, 4096], ids=["crowded buckets", "whole buckets"]
)
def test_spanning_link_components_match_reference_clusters(spark, tile_rows):
    fingerprints = {*generate_fingerprint_chains(1, 20, 30), *range(256)}
    edges = collect_rows(
        build_spanning_links(
            table(spark, "fingerprint BIGINT", zip(map(signed, fingerprints))),
            4,
            tile_rows,
        )
    )
    assert reference_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == reference_clusters(fingerprints, 4)
    assert len(edges) < 4 * len(fingerprints)


@pytest.mark.parametrize("settings", [[], ["as_if_huge"]], ids=["small", "as if huge"])
def test_clusters_edge_case_rows(odd_docs, request, settings):
    for fixture_name in settings:
        request.getfixturevalue(fixture_name)
    cluster_ids = [1, 1, 1, 4, 5, 5, 5, None, None, -9, 2**63 - 1, 10]
    expected = [
        (doc_id, signed(reference_fingerprint(text)), cluster_id)
        for (doc_id, text, _), cluster_id in zip(EDGE_CASE_ROWS, cluster_ids)
    ]
    assert_rows(find_near_duplicate_groups(odd_docs), expected)


@pytest.mark.parametrize("settings", [[], ["as_if_huge"]], ids=["small", "as if huge"])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(
    odd_docs, request, settings
):
    for fixture_name in settings:
        request.getfixturevalue(fixture_name)
    rows = collect_rows(odd_docs)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_rows(deduped_df, [rows[i] for i in (0, 3, 4, 7, 8, 9, 10, 11)])


def test_empty_input_returns_no_clusters(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()


def test_near_duplicates_job_matches_brute_force_on_sample(spark, sample_folder):
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    clusters = reference_clusters(fingerprints.values(), 4)
    min_id_by_cluster = {}
    expected = [
        (
            doc_id,
            f"{simhash:016x}",
            min_id_by_cluster.setdefault(clusters[simhash], doc_id),
        )
        for doc_id, simhash in sorted(fingerprints.items())
    ]
    assert len(min_id_by_cluster) < len(clusters)
    assert_rows(jobs.near_duplicates(spark, sample_folder), expected)
