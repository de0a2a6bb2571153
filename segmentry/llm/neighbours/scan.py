"""Adaptive dimension sampling over one cell of vectors for a batch of queries (based on Gao and Long, 2023).

After a random rotation, any subset of columns contributes roughly proportionally to the distance between two unit
vectors. Distances are therefore accumulated one column block at a time, and a candidate is pruned as soon as its
partial distance rejects the hypothesis that it is close enough to enter the query's top k. Exact inner products are
computed for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from segmentry.llm.common.arrays import concat_ranges, run_bounds
from segmentry.operators.common.matrices import squared_distances

BLOCK_COLUMNS = 16
# Candidates are scanned in chunks of increasing size, and the top-k thresholds tighten after each chunk.
_FIRST_CHUNK, _LARGEST_CHUNK = 64, 512
_ROUNDING_TOLERANCE = 1e-5


class VectorBatch(NamedTuple):
    """Vector ids, the original vectors, and the normalised, rotated vectors split into column blocks."""

    ids: np.ndarray
    original: np.ndarray
    blocks: Sequence[np.ndarray]

    @classmethod
    def rotated(
        cls, ids: np.ndarray, original: np.ndarray, rotation: np.ndarray
    ) -> VectorBatch:
        """Normalise and rotate non-zero vectors, then split them into column blocks for scanning."""
        unit_vectors = (
            original / np.linalg.norm(original, axis=1, keepdims=True) @ rotation
        ).astype(np.float32)
        starts = range(0, len(rotation), BLOCK_COLUMNS)
        return cls(
            ids,
            original,
            [unit_vectors[:, start : start + BLOCK_COLUMNS].copy() for start in starts],
        )


class Hits(NamedTuple):
    """Search hits as parallel arrays of query row index, candidate id and inner product."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> tuple[Hits, np.ndarray]:
        """Return the top ``k`` hits per query and their zero-based ranks, breaking ties by smaller id."""
        order = np.lexsort((self.vec_id, -self.score, self.query))
        counts = np.diff(run_bounds(self.query[order]))
        ranks = concat_ranges(np.zeros_like(counts), counts)
        return Hits(*(column[order[ranks < k]] for column in self)), ranks[ranks < k]


def partial_distance_bounds(dimensions: int, deviations: float) -> np.ndarray:
    """Return upper confidence bounds on the Beta-distributed fraction of squared distance seen after each block."""
    mean = np.minimum(
        np.arange(BLOCK_COLUMNS, dimensions + BLOCK_COLUMNS, BLOCK_COLUMNS)
        / dimensions,
        1,
    )
    return np.minimum(
        mean + deviations * np.sqrt(2 * mean * (1 - mean) / (dimensions + 2)), 1
    )


def scan_cell(
    queries: VectorBatch,
    cell: VectorBatch,
    min_scores: np.ndarray,
    k: int,
    deviations: float,
) -> tuple[Hits, int]:
    """Return the top ``k`` hits per query and the number of exact scores computed.

    Self-matches and hits scoring below the query's entry in ``min_scores`` are excluded.
    """
    bounds = partial_distance_bounds(cell.original.shape[1], deviations)
    min_scores = min_scores.copy()
    query_norms = np.linalg.norm(queries.original, axis=1)
    cell_norms = np.linalg.norm(cell.original, axis=1)
    hits, num_scored = (
        Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)),
        0,
    )
    start = 0
    chunk_size = _FIRST_CHUNK if np.isinf(min_scores).any() else _LARGEST_CHUNK
    while start < len(cell.ids):
        chunk = slice(start, start + chunk_size)
        # Convert each minimum inner product to the equivalent maximum squared distance between the unit vectors.
        max_dist = (
            2
            + _ROUNDING_TOLERANCE
            - 2 * np.outer(min_scores / query_norms, 1 / cell_norms[chunk])
        )
        partial_dist = squared_distances(queries.blocks[0], cell.blocks[0][chunk])
        keep = partial_dist <= max_dist * bounds[0]
        (rows, candidates), partial_dist, max_dist = (
            np.nonzero(keep),
            partial_dist[keep],
            max_dist[keep],
        )
        candidates = candidates + start
        for query_block, cell_block, bound in zip(
            queries.blocks[1:], cell.blocks[1:], bounds[1:], strict=True
        ):
            differences = query_block.take(rows, axis=0) - cell_block.take(
                candidates, axis=0
            )
            partial_dist += np.einsum("ij,ij->i", differences, differences)
            keep = np.flatnonzero(partial_dist <= max_dist * bound)
            rows = rows[keep]
            candidates = candidates[keep]
            partial_dist = partial_dist[keep]
            max_dist = max_dist[keep]

        new_hits = Hits(
            rows,
            cell.ids[candidates],
            _inner_products(queries.original, rows, cell.original, candidates),
        )
        is_valid = (new_hits.score >= min_scores[rows]) & (
            new_hits.vec_id != queries.ids[rows]
        )
        hits, ranks = Hits(
            *(
                np.concatenate([old, new[is_valid]])
                for old, new in zip(hits, new_hits, strict=True)
            )
        ).best(k)
        min_scores[hits.query[ranks == k - 1]] = hits.score[ranks == k - 1]
        start = start + chunk_size
        chunk_size = min(2 * chunk_size, _LARGEST_CHUNK)
        num_scored = num_scored + len(rows)
    return hits, num_scored


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products in dimension order, so equal vectors get identical scores regardless of position."""
    total = np.zeros(len(left_rows))
    for left_column, right_column in zip(left.T, right.T, strict=True):
        total += left_column[left_rows] * right_column[right_rows]
    return total
