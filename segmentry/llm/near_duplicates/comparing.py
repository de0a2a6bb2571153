"""All-pairs comparison within a task: sketches per ``tile``, and full shingle sets per candidate group (``meeting``).

Tiles and candidate groups are both bounded in size. Each yields at most one row per member, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from segmentry.llm.common.arrays import (
    to_list_array,
    counts_to_bounds,
    count_per_row,
    factorize,
    run_bounds,
)
from segmentry.llm.common.batches import iter_text_blocks, rebatch_by_key
from segmentry.llm.common.words import flatten_text_bytes
from segmentry.llm.near_duplicates.shingles import (
    SKETCH_DTYPE,
    SKETCH_SIZE,
    shingle_sets,
)


def find_best_matches(
    batches: Iterator[pa.RecordBatch], min_matches: int, match_cap: int
) -> Iterator[pa.RecordBatch]:
    """For each tile member, find the earlier member with the most matching sketch tokens, at least ``min_matches``.

    Match counts are capped at ``match_cap``, so that most members of a large cluster pick the same early match.
    """
    for tiles in rebatch_by_key(batches, "tile"):
        doc_ids = tiles["doc_id"].to_numpy()
        best_counts = np.zeros(len(tiles), np.int64)
        best_ids = np.zeros(len(tiles), np.int64)
        for left_rows, right_rows, match_counts in _similar_pairs(tiles, min_matches):
            match_counts = np.minimum(match_counts, match_cap)
            is_best = match_counts >= best_counts[right_rows]
            best_counts[right_rows[is_best]], best_ids[right_rows[is_best]] = (
                match_counts[is_best],
                doc_ids[left_rows[is_best]],
            )
        yield pa.record_batch(
            {"doc_id": doc_ids, "partner": best_ids, "agreement": best_counts}
        ).filter(best_counts > 0)


def find_candidate_groups(
    batches: Iterator[pa.RecordBatch], min_matches: int
) -> Iterator[pa.RecordBatch]:
    """Group the members of each tile that are connected by sketches with at least ``min_matches`` matching tokens."""
    for tiles in rebatch_by_key(batches, "tile"):
        parents = np.arange(len(tiles))
        for left_rows, right_rows, _ in _similar_pairs(tiles, min_matches):
            while (parents[left_rows] != parents[right_rows]).any():
                left_roots = parents[left_rows]
                right_roots = parents[right_rows]
                np.minimum.at(
                    parents,
                    np.maximum(left_roots, right_roots),
                    np.minimum(left_roots, right_roots),
                )
                while (parents[parents] != parents).any():
                    parents = parents[parents]
        order = np.argsort(parents, kind="stable")
        bounds = run_bounds(parents[order])
        members = to_list_array(tiles["doc_id"].to_numpy()[order], bounds)
        yield pa.record_batch({"members": members}).filter(np.diff(bounds) > 1)


def verify_candidates(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare full shingle sets within each candidate group, and emit the fewest edges that connect all similar members."""

    def iter_candidates() -> Iterator[tuple[int, int, int, np.ndarray]]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                id_columns = (
                    batch[name][block].to_pylist()
                    for name in ("meeting", "doc_id", "component")
                )
                yield from zip(
                    *id_columns,
                    shingle_sets(batch["text"][block], shingle_words),
                    strict=True,
                )

    edges = []
    for _, members in groupby(iter_candidates(), itemgetter(0)):
        _, doc_ids, components, sets = zip(*members, strict=True)
        edges.extend(
            (doc_ids[a], doc_ids[b])
            for a, b in _spanning_edges(sets, np.array(components), threshold)
        )
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"a": a, "b": b})


def _similar_pairs(
    tiles: pa.RecordBatch, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield same-tile, cross-component row pairs with similar sketches, vectorized over all tiles, one row offset at a time."""
    sketches = (
        flatten_text_bytes(tiles["sketch"])[0]
        .view(SKETCH_DTYPE)
        .reshape(-1, SKETCH_SIZE)
    )
    components = tiles["component"].to_numpy()
    bounds = run_bounds(tiles["tile"].to_numpy())
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    rows = np.arange(len(tiles))
    for offset in range(1, np.diff(bounds).max()):
        rows = rows[rows + offset < tile_ends[rows]]
        left_rows = rows[components[rows] != components[rows + offset]]
        match_counts = (sketches[left_rows] == sketches[left_rows + offset]).sum(
            axis=1, dtype=np.uint8
        )
        is_similar = match_counts >= min_matches
        yield left_rows[is_similar], left_rows[is_similar] + offset, match_counts[
            is_similar
        ]


def _spanning_edges(
    sets: tuple[np.ndarray, ...], labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge the components of similar sets.

    Every cross-component pair has a member outside the most common label, so only those members are compared with all.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bounds, (codes, num_distinct) = counts_to_bounds(sizes), factorize(
        np.concatenate(sets)
    )
    unique_labels, label_counts = np.unique(labels, return_counts=True)
    for member in np.flatnonzero(labels != unique_labels[label_counts.argmax()]):
        shingle_mask = np.zeros(num_distinct, bool)
        shingle_mask[codes[bounds[member] : bounds[member + 1]]] = True
        overlap = count_per_row(shingle_mask[codes], bounds)
        is_similar = (
            overlap * threshold.denominator
            >= (sizes + sizes[member] - overlap) * threshold.numerator
        )
        for other in np.flatnonzero(is_similar & (labels != labels[member])):
            if labels[other] != labels[member]:
                labels[labels == labels[other]] = labels[member]
                yield member, other
        if (labels == labels[0]).all():
            return
