"""Maximum inner product search within a single task, using annuli around pivot vectors.

An annulus holds vectors whose distance to a pivot is between ``inner`` and ``outer``. By the triangle
inequality, the gap between that range and a query's distance to the pivot is a lower bound on the
query's distance to any member. Since ``2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``, this gap and the
annulus's maximum squared norm (``energy``) give an upper bound on its scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Safety margin for upper bounds, relative to the squared norms involved. Well above rounding error.
_BOUND_TOLERANCE = 1e-5
_MAX_BUFFERED_HITS = 500_000


@dataclass(frozen=True)
class Annuli:
    """Index of ``pivots`` with each annulus's ``pivot`` index, radii and maximum squared norm (``energy``)."""

    pivots: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    energy: np.ndarray

    @classmethod
    def of(cls, pivots: np.ndarray, table: pa.Table) -> "Annuli":
        return cls(
            pivots,
            *(table[name].to_numpy() for name in ("pivot", "inner", "outer", "energy")),
        )

    def reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pivot distance and a lower bound on member distances for each query and annulus."""
        pivot_dist = distances(queries, self.pivots)[:, self.pivot]
        return pivot_dist, np.maximum(
            np.maximum(self.inner - pivot_dist, pivot_dist - self.outer), 0.0
        )

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on member scores for each query and annulus."""
        pivot_dist, min_dist = self.reach(queries)
        query_sq_norms = squared_norms(queries)[:, None]
        upper_bound = np.minimum(
            (query_sq_norms + self.energy - min_dist**2) / 2,
            np.sqrt(query_sq_norms * self.energy),
        )
        return np.maximum(
            upper_bound
            + _BOUND_TOLERANCE * (query_sq_norms + self.energy + pivot_dist**2),
            LOWEST,
        )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to a matrix, zero-padding or truncating each row to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector."""
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    sq_dist = (
        squared_norms(vectors)[:, None]
        + squared_norms(pivots)
        - 2 * (vectors.astype(np.float64) @ pivots.T)
    )
    return np.sqrt(np.maximum(sq_dist, 0.0))


def search(
    annuli: Annuli,
    members: list[tuple[np.ndarray, np.ndarray]],
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return (query id, vector id, score) rows for each query's top ``k`` hits that meet its minimum score.

    ``members`` holds the ids and vectors of each annulus. Each query scans the annuli in growing batches,
    in descending order of upper bound, and stops once the bound falls below its k-th best score.
    """
    upper_bounds, min_scores = annuli.ceilings(queries), min_scores.copy()
    scan_ranks = np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)
    max_product = np.sqrt(squared_norms(queries).max() * annuli.energy.max())
    hits = [np.empty((0, 3), np.int64)]
    num_buffered = 0
    num_scanned = 0

    def prune_to_top_k() -> None:
        candidates = np.concatenate(hits)
        candidates = candidates[
            np.lexsort((candidates[:, 1], ~candidates[:, 2], candidates[:, 0]))
        ]
        rank = np.arange(len(candidates)) - np.searchsorted(
            candidates[:, 0], candidates[:, 0]
        )
        min_scores[candidates[rank == k - 1, 0]] = candidates[rank == k - 1, 2]
        hits[:] = [candidates[rank < k]]

    while (
        scan_mask := (scan_ranks >= num_scanned)
        & (scan_ranks <= 4 * num_scanned)
        & (upper_bounds >= min_scores[:, None])
    ).any():
        for annulus in np.flatnonzero(scan_mask.any(axis=0)):
            query_indices, (ids, vectors) = (
                np.flatnonzero(scan_mask[:, annulus]),
                members[annulus],
            )
            scores = _inner_products(queries[query_indices], vectors, max_product)
            row, column = np.nonzero(
                (scores >= min_scores[query_indices, None])
                & (ids != query_ids[query_indices, None])
            )
            hits.append(
                np.column_stack([query_indices[row], ids[column], scores[row, column]])
            )
            num_buffered += len(row)
            if num_buffered > _MAX_BUFFERED_HITS:
                prune_to_top_k()
                num_buffered = 0
        prune_to_top_k()
        num_scanned = 4 * num_scanned + 1
    return np.column_stack([query_ids[hits[0][:, 0]], hits[0][:, 1:]])


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, max_product: float
) -> np.ndarray:
    """Compute inner products using the fastest exact dtype, saturating at the int64 limits."""
    if max_product < 2**52:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    if max_product < 2**62:
        return queries @ vectors.T
    return np.clip(
        queries.astype(object) @ vectors.T.astype(object), LOWEST, HIGHEST
    ).astype(np.int64)
