"""Word tokenization and n-gram hashing for a batch of texts within a task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentry.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    counts_to_bounds,
    mix64,
    concat_ranges,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Hashing is vectorized across words, eight bytes at a time. The rare words longer than this are hashed individually.
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def words_sha256(text: Column) -> Column:
    """Return the SHA-256 of a text's words joined by single spaces. Null text is treated as empty."""
    normalised = F.regexp_replace(
        F.coalesce(text, F.lit("")),
        r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*",
        " ",
    )
    return F.sha2(F.trim(normalised), 256)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their boundary offsets. Null text is treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_uppercase(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII uppercase letters."""
    return (data >= ord("A")) & (data <= ord("Z"))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Word ``w`` is ``data[starts[w]:ends[w]]``.

    ``text_bounds`` holds the text boundaries as byte offsets, and ``bounds`` holds them as word offsets.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> TokenizedTexts:
        """Split the texts on whitespace, optionally lowercasing ASCII letters first."""
        data, text_bounds = flatten_text_bytes(texts)
        if lower_case:
            data = data | (is_uppercase(data).view(np.uint8) << 5)
        in_word = ~is_space(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def without(self, row: int, spans: Sequence[tuple[int, int]]) -> bytes:
        """Return text ``row`` with the given sorted, disjoint word spans and their trailing whitespace removed."""
        starts = np.append(
            self.starts[self.bounds[row] : self.bounds[row + 1]],
            self.text_bounds[row + 1],
        )
        kept_ranges = np.concatenate(
            [[self.text_bounds[row]], starts[np.ravel(spans)], starts[-1:]]
        ).reshape(-1, 2)
        return b"".join(self.data[start:end] for start, end in kept_ranges)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the batch's vocabulary."""
        words = to_binary_array(
            self.data[~is_space(self.data)], counts_to_bounds(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_at_offset = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return uint64_at_offset[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_GAMMA + read_chunks(self.starts, lengths)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                + read_chunks(self.starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def window_hashes(
    word_hashes: np.ndarray, bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each window of ``window_size`` words within a text. Return the hashes in order and their per-text bounds."""
    window_counts = np.maximum(np.diff(bounds) - window_size + 1, 0)
    num_starts = max(len(word_hashes) - window_size + 1, 0)
    rolling_hashes = word_hashes[:num_starts].copy()
    for shift in range(1, window_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[shift : shift + num_starts]
    return mix64(
        rolling_hashes[concat_ranges(bounds[:-1], window_counts)]
    ), counts_to_bounds(window_counts)
