"""Batched top-k search over a block of vectors, pruning candidates by partial distance.

After a random rotation, any d of the D dimensions are an unbiased sample of a distance (Gao and
Long, "High-Dimensional Approximate Nearest Neighbor Search", 2023): their fraction of the squared
distance follows a Beta(d/2, (D-d)/2) distribution. A candidate can therefore be pruned as soon as
its partial distance is too large to be explained by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK_DIMENSIONS = 16

_PAIRS_PER_BATCH = 2**17
_VALUES_PER_BATCH = 2**20
# Allows for float32 rounding error in the rotated vectors, so that ties are not pruned.
_TOLERANCE = 1e-5


class Vectors(NamedTuple):
    """Ids, original vectors, norms, and rotated unit vectors stored in column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    columns: np.ndarray

    def part(self, rows: slice) -> Vectors:
        """Return the vectors in the given row slice."""
        return Vectors(*(values[rows] for values in self[:3]), self.columns[:, rows])


class Hits(NamedTuple):
    """Query-candidate pairs with their exact inner products."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first to avoid overflow when squaring."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return vectors / scales / scaled_norms, (scales * scaled_norms)[:, 0]


def to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Reshape vectors to ``[block, row, dimension]``, zero-padding the last block."""
    padded = np.pad(rotated, ((0, 0), (0, -rotated.shape[1] % BLOCK_DIMENSIONS)))
    blocks = padded.reshape(len(padded), -1, BLOCK_DIMENSIONS).swapaxes(0, 1)
    return np.ascontiguousarray(blocks, np.float32)


def _max_distance_fraction(scanned_dims: int, n_dims: int, z_score: float) -> float:
    """Return an upper confidence bound on the fraction of squared distance in ``scanned_dims``."""
    fraction = min(scanned_dims / n_dims, 1.0)
    return min(
        fraction + z_score * math.sqrt(2 * fraction * (1 - fraction) / (n_dims + 2)),
        1.0,
    )


def _exact(
    queries: Vectors, block: Vectors, asking: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows))
    batch_size = max(_VALUES_PER_BATCH // block.originals.shape[1], 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        scores[batch] = (
            queries.originals[asking[batch]] * block.originals[rows[batch]]
        ).sum(axis=1)
    return scores


def _initial_lower_bounds(
    queries: Vectors,
    lower_bounds: np.ndarray,
    block: Vectors,
    dot_products: np.ndarray,
    k: int,
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Set each missing lower bound to the minimum score of the query's most promising candidates.

    Also returns those seed pairs. They are never pruned, so a query cannot get too few results.
    """
    n_seeds = k + 1  # One candidate may be the query itself.
    unbounded_idx = np.flatnonzero(
        np.isneginf(lower_bounds) & (len(block.ids) >= n_seeds)
    )
    if len(unbounded_idx) == 0:
        return lower_bounds, (unbounded_idx, unbounded_idx)
    rows = np.argpartition(-dot_products[unbounded_idx] * block.norms, k, axis=1)[
        :, :n_seeds
    ]
    seed_pairs = np.repeat(unbounded_idx, n_seeds), rows.ravel()
    lower_bounds = lower_bounds.copy()
    lower_bounds[unbounded_idx] = (
        _exact(queries, block, *seed_pairs).reshape(-1, n_seeds).min(axis=1)
    )
    return lower_bounds, seed_pairs


def _scan(
    queries: Vectors, lower_bounds: np.ndarray, block: Vectors, k: int, z_score: float
) -> Hits:
    n_dims = block.originals.shape[1]
    dot_products = queries.columns[0] @ block.columns[0].T
    lower_bounds, seed_pairs = _initial_lower_bounds(
        queries, lower_bounds, block, dot_products, k
    )
    # A candidate meets the lower bound iff its unit vector is within this squared distance.
    radii = 2 + _TOLERANCE - 2 * (lower_bounds / queries.norms)[:, None] / block.norms
    radii[seed_pairs] = np.inf
    squared_norms = [
        np.square(vectors.columns[0]).sum(axis=1) for vectors in (queries, block)
    ]
    partial_dist = squared_norms[0][:, None] + squared_norms[1] - 2 * dot_products

    is_candidate = partial_dist <= radii * _max_distance_fraction(
        BLOCK_DIMENSIONS, n_dims, z_score
    )
    query_idx, rows = np.nonzero(is_candidate & (queries.ids[:, None] != block.ids))
    partial_dist = partial_dist[query_idx, rows]
    radii = radii[query_idx, rows]
    for dim_block in range(1, len(block.columns)):
        diffs = queries.columns[dim_block].take(query_idx, 0) - block.columns[
            dim_block
        ].take(rows, 0)
        partial_dist += np.einsum("ij,ij->i", diffs, diffs)
        max_fraction = _max_distance_fraction(
            (dim_block + 1) * BLOCK_DIMENSIONS, n_dims, z_score
        )
        keep = np.flatnonzero(partial_dist <= radii * max_fraction)
        query_idx = query_idx[keep]
        rows = rows[keep]
        partial_dist = partial_dist[keep]
        radii = radii[keep]

    scores = _exact(queries, block, query_idx, rows)
    order = np.lexsort((block.ids[rows], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return Hits(queries.ids[query_idx[top_k]], block.ids[rows[top_k]], scores[top_k])


def scan_block(
    queries: Vectors, lower_bounds: np.ndarray, block: Vectors, k: int, z_score: float
) -> Iterator[Hits]:
    """Yield each query's top ``k`` candidates among those scoring at least its lower bound.

    A lower bound of ``-inf`` means that none is known yet. Self-matches are excluded.
    """
    batch_size = max(_PAIRS_PER_BATCH // len(block.ids), 1)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(queries.ids), batch_size)
    ):
        yield _scan(queries.part(batch), lower_bounds[batch], block, k, z_score)
