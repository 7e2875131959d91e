"""Tests for the pivot index against brute-force inner product search."""

import math
from operator import mul

import numpy as np
import pytest

from askmill.llm import annuli, duckdb_sql, jobs
from askmill.llm.pivot_search import PivotIndex, quantise
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, collect_rows, table

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def reference_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = sorted(
            (-max(min(score, annuli.HIGHEST), annuli.LOWEST), vec_id)
            for score, vec_id in scores
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_search_is_exact_for_clusters_with_varying_norms_and_many_duplicates(
    spark, as_if_huge
):
    rng = np.random.default_rng(4)
    centres = rng.integers(-900, 900, (12, 6))
    vectors = centres[rng.integers(0, 12, 1500)] + rng.integers(-40, 40, (1500, 6))
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(1500).tolist(), vectors.tolist()))
    index = PivotIndex.build(
        table(spark, VECTORS_SCHEMA, rows),
        pivots=16,
        sample_rows=200,
        shard_bytes=6_000,
    )
    assert_rows(
        index.top_k(table(spark, VECTORS_SCHEMA, rows[::20]), 7),
        reference_top_k(rows, rows[::20], 7),
    )
    shard_sizes = dict(
        collect_rows(
            index.annuli.selectExpr("shard", "size(ids) n").groupBy("shard").sum("n")
        )
    ).values()
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < len(rows) / 5


def test_search_prunes_annuli_by_score_bound():
    pivots = np.array([[100.0, 0.0], [-100.0, 0.0]])
    inner_radii, outer_radii = np.array([[0, 0, 90.0], [9, 9, 99.0]])
    bounds = annuli.Annuli(
        pivots, np.array([1, 0, 0]), inner_radii, outer_radii, np.full(3, 10_100.0)
    )
    candidates = np.array([4, 3, 5]), np.array([[100, 1], [100, 1], [99, 5]])
    hits = annuli.search(
        bounds,
        [None, candidates, None],
        np.array([9]),
        np.array([[100, 0]]),
        np.array([annuli.LOWEST]),
        2,
    )
    assert hits.tolist() == [[9, 3, 10_000], [9, 4, 10_000]]


@pytest.mark.parametrize(
    "large", [2**29 + 1, 2**62], ids=["beyond doubles", "beyond 64 bits"]
)
def test_search_handles_edge_case_rows(spark, large):
    valid_rows = [
        (1, [3, 4]),
        (2, [3]),
        (3, []),
        (4, [0, 0]),
        (5, [-1, 2, 7]),
        (5, [-1, 2, 7]),
    ]
    valid_rows += [(6, [large, 1]), (7, [-large, 1])]
    df = with_conflicting_columns(
        table(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, (8, None), (9, [1, None]), (None, [9, 9])],
        )
    )
    assert_rows(
        PivotIndex.build(df).top_k(df, 10),
        reference_top_k(valid_rows, dict(valid_rows).items(), 10),
    )


@pytest.mark.parametrize(
    "least, most, size", [(-128, 127, 1), (-128, 128, 2), (-(2**15) - 1, 0, 4)]
)
def test_index_uses_smallest_integer_type_and_supports_wider_queries(
    spark, least, most, size
):
    rows = [(1, [least, most]), (2, [most, most]), (3, [least, least])]
    queries = [(7, [2**40, -3]), (8, [least, 1])]
    index = PivotIndex.build(table(spark, VECTORS_SCHEMA, rows))
    assert_rows(index.annuli.selectExpr("sum(length(vectors))"), [(6 * size,)])
    assert_rows(
        index.top_k(table(spark, VECTORS_SCHEMA, queries), 2),
        reference_top_k(rows, queries, 2),
    )


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert PivotIndex.build(empty_df).top_k(vectors_df, 3).isEmpty()
    assert PivotIndex.build(vectors_df).top_k(empty_df, 3).isEmpty()


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = table(spark, "embedding ARRAY<FLOAT>", zip(embeddings))
    assert collect_rows(df.select(quantise("embedding", 1024))) == list(
        zip([[512, -1], [], None, None, None, None])
    )


def test_nearest_embeddings_job_matches_sql(spark, samples):
    folder = str(samples / "sf0.1")
    assert_matches_sql(
        jobs.nearest_embeddings(spark, folder), duckdb_sql.NEAREST_EMBEDDINGS, folder
    )
