"""Hashed features of a block of texts inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from segmentry.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
)
from segmentry.llm.common.words import TokenizedTexts, is_uppercase, flatten_text_bytes

FEATURE_BITS = 20
_STEM_BYTES = 6
# A word's shape is the set of these classes among its bytes, and whether it repeats the word before.
_LOWER, _CAPITAL, _DIGIT, _PAUSE, _MARK, _OTHER, _DOUBLED = (
    1 << bit for bit in range(7)
)
_NUM_WORD_SHAPES = 1 << 7
# A feature that a text holds once stays small, however short the text.
_SMOOTHING_WORDS = 20


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sparse features of each whole text: bounds, feature numbers and values.

    Every word counts for three features: its letters and digits in lower case, its first few of those, and its shape.
    A feature's value is the square root of its share of the words. A text without words has no features.
    """
    words = TokenizedTexts.of(texts)
    codes, vocabulary = words.encode()
    owners = bounds_to_row_indices(words.bounds)
    features = _word_features(vocabulary)[:, codes]
    features[2, 1:] += _DOUBLED * (
        (codes[1:] == codes[:-1]) & (owners[1:] == owners[:-1])
    )

    keys = np.sort((features + (owners << FEATURE_BITS)).ravel())
    runs = run_bounds(keys)
    rows, numbers = np.divmod(keys[runs[:-1]], 1 << FEATURE_BITS)
    values = np.sqrt(np.diff(runs) / (words.counts + _SMOOTHING_WORDS)[rows])
    return (
        np.searchsorted(rows, np.arange(len(texts) + 1)),
        numbers.astype(np.int32),
        values.astype(np.float32),
    )


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    """The three feature numbers (rows) of each distinct word (column)."""
    data, bounds = flatten_text_bytes(vocabulary)
    classes = np.full(256, _OTHER)
    classes[ord("a") : ord("z") + 1] = classes[0x80:] = _LOWER
    classes[ord("A") : ord("Z") + 1] = _CAPITAL
    classes[ord("0") : ord("9") + 1] = _DIGIT
    classes[list(b".,;:'\"()-")] = _PAUSE
    classes[list(b"!?")] = _MARK
    shapes = np.zeros(len(vocabulary), np.int64)
    np.bitwise_or.at(shapes, bounds_to_row_indices(bounds), classes[data])

    kept = np.flatnonzero(classes[data] <= _DIGIT)
    letters = (data | (is_uppercase(data).view(np.uint8) << 5))[kept]
    bounds = np.searchsorted(kept, bounds)
    places = concat_ranges(np.zeros(len(vocabulary), np.int64), np.diff(bounds))
    sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64((places * 256 + letters).astype(np.uint64))),
        ]
    )
    whole = sums[bounds[1:]] - sums[bounds[:-1]]
    stems = (
        sums[np.minimum(bounds[1:], bounds[:-1] + _STEM_BYTES)]
        - sums[bounds[:-1]]
        + GOLDEN_GAMMA
    )
    hashed = mix64(np.stack([whole, stems])) % np.uint64(
        (1 << FEATURE_BITS) - _NUM_WORD_SHAPES
    )
    return np.vstack([hashed.astype(np.int64) + _NUM_WORD_SHAPES, shapes])
