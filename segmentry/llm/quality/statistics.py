"""The rule statistics of a block of texts inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from segmentry.llm.common.arrays import (
    to_binary_array,
    counts_to_bounds,
    count_per_row,
    factorize,
    mix64,
    bounds_to_row_indices,
)
from segmentry.llm.common.words import (
    TokenizedTexts,
    is_uppercase,
    is_space,
    window_hashes,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
    "n_doubled_words",
)
SYMBOLS = b"#*$%&|<>"
_EMPHASIS_MARKS = b"!?"
_REPEAT_WINDOW = 8


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each whole text, all 0 for a null one.

    ``word_chars`` are the code points in words; ``n_symbols``, ``n_capitals`` and ``n_marks`` the characters of
    ``SYMBOLS``, A to Z, and ! or ?; ``n_lines`` the lines with a word and ``n_dup_lines`` those of them that equal an
    earlier line; ``n_repeat_words`` the words in runs of eight that occur twice or more, the first time included; and
    ``n_doubled_words`` the words that equal the one before.
    """
    words = TokenizedTexts.of(texts)
    data = words.data
    hashes = words.hashes()
    owners = bounds_to_row_indices(words.bounds)
    is_doubled = np.zeros(len(hashes), bool)
    is_doubled[1:] = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    lines, distinct_lines = _count_lines(words)

    def count_bytes(flags: np.ndarray) -> np.ndarray:
        return count_per_row(flags, words.text_bounds)

    return {
        "n_words": words.counts,
        "word_chars": np.diff(words.text_bounds)
        - count_bytes(is_space(data) | (data & 0xC0 == 0x80)),
        "n_symbols": count_bytes(_is_in(data, SYMBOLS)),
        "n_dup_lines": lines - distinct_lines,
        "n_repeat_words": count_per_row(
            _in_repeated_window(hashes, words.bounds), words.bounds
        ),
        "n_lines": lines,
        "n_capitals": count_bytes(is_uppercase(data)),
        "n_marks": count_bytes(_is_in(data, _EMPHASIS_MARKS)),
        "n_doubled_words": count_per_row(is_doubled, words.bounds),
    }


def _is_in(data: np.ndarray, characters: bytes) -> np.ndarray:
    found = np.zeros(len(data), bool)
    for character in characters:
        found |= data == character
    return found


def _count_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines with a word, and how many of them are distinct."""
    is_break = words.data == ord("\n")
    breaks = np.flatnonzero(is_break)
    line_bounds = np.sort(np.concatenate([words.text_bounds, breaks + 1]))
    lines = to_binary_array(
        words.data[~is_break], line_bounds - np.searchsorted(breaks, line_bounds)
    )
    has_word = np.diff(np.searchsorted(words.starts, line_bounds)) > 0
    owners = (
        np.searchsorted(words.text_bounds, line_bounds[:-1][has_word], side="right") - 1
    )
    distinct = np.unique(
        (owners << 32) + lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(owners, minlength=len(words.counts)), np.bincount(
        distinct >> 32, minlength=len(words.counts)
    )


def _in_repeated_window(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    windows, window_bounds = window_hashes(hashes, bounds, _REPEAT_WINDOW)
    owners = bounds_to_row_indices(window_bounds)
    codes, _ = factorize(
        windows + mix64(np.arange(len(bounds), dtype=np.uint64))[owners]
    )
    repeated = np.flatnonzero(np.bincount(codes)[codes] > 1)
    starts = repeated + (bounds - window_bounds)[owners[repeated]]
    changes = np.zeros(len(hashes) + 1, np.int8)
    changes[starts] += 1
    changes[starts + _REPEAT_WINDOW] -= 1
    return counts_to_bounds(changes)[1:-1] > 0
