"""Executor-side steps of prefix doubling: fingerprinting, comparing and extending word windows.

A window is a record of its fingerprint (``name``, a hash of its words), document id, start offset and state.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from segmentry.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    factorize,
    mix64,
    concat_ranges,
    run_bounds,
)
from segmentry.llm.common.words import TokenizedTexts, window_hashes
from segmentry.llm.substrings.parcels import WINDOW_DTYPE, ShuffleRouting

# ALONE: not seen in any other document so far. ORIGINAL: seen only in later ones. COPIED: seen in an earlier one.
ALONE, ORIGINAL, COPIED = 0, 1, 2
# The window inherits its state from a representative: an identical window in the same document.
LOCAL_DUPLICATE = 3
# First-level fingerprints only select candidates, and each next-level fingerprint combines two of them.
_SEED_HASH_BITS = 48


def seed_windows(
    doc_ids: np.ndarray, texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all windows of ``length`` words and their bucket hashes, after deduplicating the texts by id."""
    doc_ids, first_indices = np.unique(doc_ids, return_index=True)
    words = TokenizedTexts.of(texts.take(first_indices))
    hashes, bounds = window_hashes(words.hashes(), words.bounds, length)
    counts = np.diff(bounds)
    windows = np.zeros(len(hashes), WINDOW_DTYPE)
    windows["name"] = hashes >> (64 - _SEED_HASH_BITS)
    windows["doc_id"] = np.repeat(doc_ids, counts)
    windows["start"] = concat_ranges(np.zeros_like(counts), counts)
    return windows, hashes


def update_window_states(windows: np.ndarray) -> np.ndarray:
    """Promote states in place by comparing fingerprints, and return each window's zero-based fingerprint code.

    Safe to run on any subset: the matches it finds also hold for the full dataset.
    """
    codes, num_fingerprints = factorize(windows["name"])
    doc_ids = windows["doc_id"].copy()
    min_doc_ids = np.full(num_fingerprints, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_copy = doc_ids > min_doc_ids[codes]
    has_copies = np.zeros(num_fingerprints, np.uint8)
    has_copies[codes[is_copy]] = 1
    windows["state"] = np.maximum(windows["state"], has_copies[codes] + is_copy)
    return codes


def partition_by_fingerprint(
    windows: np.ndarray, bucket_hashes: np.ndarray, routing: ShuffleRouting
) -> pa.RecordBatch:
    """Build shuffle messages that co-locate identical windows.

    Windows are compared within the block first, and known copies need no further comparison. The remaining windows of
    a fingerprint all belong to one document: one becomes the representative and the rest are local duplicates. To avoid
    skew, copies and local duplicates are partitioned by document and position instead, so a fingerprint's bucket
    receives it once per block however common the passage is.
    """
    codes = update_window_states(windows)
    pending = np.flatnonzero(windows["state"] != COPIED)
    representatives = np.empty(len(windows), np.int64)
    representatives[codes[pending]] = pending
    windows["state"][
        pending[representatives[codes[pending]] != pending]
    ] = LOCAL_DUPLICATE
    duplicates = np.flatnonzero(windows["state"] >= COPIED)
    shuffle_keys = bucket_hashes.copy()
    shuffle_keys[duplicates] = _document_hashes(windows.take(duplicates)) + (
        windows["start"][duplicates] >> 8
    ).astype(np.uint64)
    return routing.send(windows, shuffle_keys)


def partition_by_document(
    windows: np.ndarray, routing: ShuffleRouting
) -> pa.RecordBatch:
    """Build shuffle messages that co-locate each document's windows."""
    return routing.send(windows, _document_hashes(windows))


def resolve_local_duplicates(windows: np.ndarray) -> np.ndarray:
    """Copy each representative's state to its local duplicates and drop ``ALONE`` windows. Expects whole documents."""
    is_local_duplicate = windows["state"] == LOCAL_DUPLICATE
    affected = np.flatnonzero(
        np.isin(windows["doc_id"], np.unique(windows["doc_id"][is_local_duplicate]))
    )
    codes, num_keys = factorize(
        windows["name"][affected] + _document_hashes(windows.take(affected))
    )
    resolved_states = np.full(num_keys, ALONE, np.uint8)
    is_resolved = ~is_local_duplicate[affected]
    resolved_states[codes[is_resolved]] = windows["state"][affected[is_resolved]]
    windows["state"][affected] = resolved_states[codes]
    return windows.compress(windows["state"] != ALONE)


def sort_by_position(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort windows by document and start. Also return their packed (document, start) positions."""
    doc_codes, _ = factorize(windows["doc_id"])
    positions = (doc_codes << 32) + windows["start"]
    order = np.argsort(positions)
    order = order[run_bounds(positions[order])[:-1]]
    return windows.take(order), positions[order]


def extend(
    windows: np.ndarray, positions: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend windows by ``step`` words where both halves are present, and return them with their bucket hashes."""
    right_indices = np.minimum(
        np.searchsorted(positions, positions + step), len(positions) - 1
    )
    matched = np.flatnonzero(positions[right_indices] == positions + step)
    extended = windows.take(matched)
    left = extended["name"].copy()
    right = windows["name"][right_indices[matched]]
    extended["name"], extended["state"] = mix64(mix64(left) + right), ALONE
    # The bucket is independent of the fingerprint, so fingerprints need only be unique per bucket, at any corpus size.
    return extended, mix64(left + right * GOLDEN_GAMMA)


def merge_duplicate_spans(
    windows: np.ndarray, positions: np.ndarray, length: int
) -> pa.RecordBatch:
    """Merge each document's copied windows into maximal word spans (``start`` inclusive, ``end`` exclusive)."""
    is_copy = windows["state"] == COPIED
    positions = positions[is_copy]
    doc_ids = windows["doc_id"][is_copy]
    starts = windows["start"][is_copy]
    span_bounds = run_bounds(
        np.cumsum(np.diff(positions, prepend=positions[:1]) > length)
    )
    first = span_bounds[:-1]
    last = span_bounds[1:] - 1
    spans = pa.StructArray.from_arrays(
        [starts[first], starts[last] + length], ["start", "end"]
    )
    doc_bounds = run_bounds(doc_ids[first])
    return pa.record_batch(
        {
            "doc_id": doc_ids[first][doc_bounds[:-1]],
            "spans": to_list_array(spans, doc_bounds),
        }
    )


def _document_hashes(windows: np.ndarray) -> np.ndarray:
    return mix64(windows["doc_id"].astype(np.uint64))
