"""Compute shingle sets and their MinHash sketches for a block of texts within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from segmentry.llm.common.arrays import GOLDEN_GAMMA, to_binary_array, mix64
from segmentry.llm.common.words import TokenizedTexts, window_hashes

# Number of MinHash tokens per sketch, each truncated to two bytes. The fraction of matching tokens in two sketches
# estimates the Jaccard similarity of their sets.
SKETCH_SIZE = 128
SKETCH_DTYPE = np.dtype("<u2")
_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words, but at least one, is one shingle."""
    words = TokenizedTexts.of(texts, lower_case=True)
    word_hashes = words.hashes()
    hashes, bounds = window_hashes(word_hashes, words.bounds, shingle_words)
    sets = [_sorted_unique(shingles) for shingles in np.split(hashes, bounds[1:-1])]
    for row in np.flatnonzero((words.counts > 0) & (words.counts < shingle_words)):
        row_hashes = word_hashes[words.bounds[row] : words.bounds[row + 1]]
        sets[row] = np.array([xxhash.xxh3_64_intdigest(row_hashes)], np.uint64)
    return sets


def compute_signatures(texts: pa.Array, shingle_words: int) -> dict[str, object]:
    """Return the size, 128-bit fingerprint and sketch of each text's shingle set."""
    sets = shingle_sets(texts, shingle_words)
    return {
        "n_shingles": np.array([len(shingles) for shingles in sets]),
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "sketch": to_binary_array(
            sketch(sets).ravel(), np.arange(len(sets) + 1) * SKETCH_SIZE
        ),
    }


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of MinHash tokens per set, using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

    Each pass hashes every shingle into one bin, and each bin keeps the smallest hash from the earliest pass. A set is
    skipped once all its bins are filled, so long texts cost one hash per shingle. The final passes fill the bins in order.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles, row_indices = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    bins = np.full((len(sets), SKETCH_SIZE), _EMPTY_BIN)
    for pass_index, salt in enumerate(
        np.arange(1, 2 * SKETCH_SIZE + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        hashes = mix64(shingles + salt)
        bin_indices = (
            (hashes % SKETCH_SIZE).astype(np.int64)
            if pass_index < SKETCH_SIZE
            else pass_index - SKETCH_SIZE
        )
        np.minimum.at(
            bins.ravel(),
            row_indices * SKETCH_SIZE + bin_indices,
            np.uint64(pass_index << 55) | (hashes >> 9),
        )
        has_empty_bins = (bins == _EMPTY_BIN).any(axis=1)[row_indices]
        shingles, row_indices = shingles[has_empty_bins], row_indices[has_empty_bins]
        if not len(shingles):
            break
    return bins.astype(SKETCH_DTYPE)


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )
