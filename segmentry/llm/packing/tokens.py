"""Token ids for a block of texts inside a task."""

from __future__ import annotations

import array
import codecs
import re
import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from segmentry.llm.common.arrays import to_binary_array, to_list_array, counts_to_bounds
from segmentry.llm.common.words import is_space, flatten_text_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_CHUNKS = 1_000_000
_TEXTS_PER_CALL = 4096
# Latin letters after an optional space, which a byte-level tokenizer hands to its model in one piece.
_PLAIN_WORD = re.compile(rb" ?[A-Za-z]*(?:\xc3[\x80-\x96\x98-\xb6\xb8-\xbf][A-Za-z]*)*")


class Encoder:
    """The ids of a ``tokenizers`` definition, without added special tokens, truncation or padding.

    A byte-level tokenizer never joins a word to the white space or punctuation after it. Its texts are therefore cut
    there, and each distinct chunk is encoded once, which gives the same ids several times faster. Other tokenizers get
    whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _cuts_at_words(self._tokenizer)
        added = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._is_mark = np.isin(
            np.arange(256),
            [ord(mark) for mark in string.punctuation if mark not in added],
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and their bounds. A null text has none."""
        data, text_bounds = flatten_text_bytes(texts)
        if not self._cuts_at_words:
            return _encode_in_batches(
                self._encode_texts, to_binary_array(data, text_bounds)
            )
        if len(self._chunks) > _MAX_CACHED_CHUNKS:
            self._forget()

        cuts = _find_word_ends(data, text_bounds, self._is_mark)
        chunks = to_binary_array(data, cuts).dictionary_encode()
        entries = self._entries(chunks.dictionary)
        ids = to_list_array(self._ids, self._bounds).take(entries).take(chunks.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, text_bounds)],
        )

    def _forget(self) -> None:
        self._chunks, self._ids, self._bounds = (
            pa.array([], pa.binary()),
            np.empty(0, TOKEN_ID_DTYPE),
            np.zeros(1, np.int64),
        )

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Where each of the distinct chunks is remembered, after encoding those that were not."""
        places = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        entries = np.full(len(chunks), -1)
        entries[places[places >= 0]] = np.flatnonzero(places >= 0)
        unseen = chunks.filter(entries < 0)
        entries[entries < 0] = len(self._chunks) + np.arange(len(unseen))
        ids, bounds = _encode_in_batches(self._encode_chunks, unseen)
        self._chunks = pa.concat_arrays([self._chunks, unseen])
        self._bounds = np.concatenate([self._bounds, bounds[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return entries

    def _encode_chunks(self, chunks: Sequence[bytes]) -> list[list[int]]:
        """Plain words skip the tokenizer's splitting and offset tracking, which cost more than its model."""
        tokenize = self._tokenizer.model.tokenize
        alphabet = _byte_alphabet()
        encoded = [
            (
                [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(chunk, "strict", alphabet)[0]
                    )
                ]
                if _PLAIN_WORD.fullmatch(chunk)
                else None
            )
            for chunk in chunks
        ]
        others = iter(
            self._encode_texts(
                [
                    chunk
                    for chunk, ids in zip(chunks, encoded, strict=True)
                    if ids is None
                ]
            )
        )
        return [next(others) if ids is None else ids for ids in encoded]

    def _encode_texts(self, texts: Sequence[bytes]) -> list[list[int]]:
        strings = [text.decode(errors="replace") for text in texts]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]


def _encode_in_batches(
    encode: Callable[..., list[list[int]]], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """All ids end to end and their bounds, with only a few texts at a time as Python objects."""
    ids, counts = array.array("I"), array.array("q")
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        encoded = encode(
            texts.slice(start, _TEXTS_PER_CALL).to_numpy(zero_copy_only=False)
        )
        ids.extend(chain.from_iterable(encoded))
        counts.extend(map(len, encoded))
    return np.array(ids, TOKEN_ID_DTYPE), counts_to_bounds(np.array(counts, np.int64))


def _byte_alphabet() -> str:
    """The character that stands for each byte: itself where it is visible, and else the next one from U+0100 on."""
    characters = sorted(pre_tokenizers.ByteLevel.alphabet())
    stand_ins = (character for character in characters if ord(character) > 0xFF)
    return "".join(
        chr(byte) if chr(byte) in characters else next(stand_ins) for byte in range(256)
    )


def _cuts_at_words(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.content.isalpha() for token in added
        )
        and all([token.content] == token.content.split() for token in added)
    )


def _find_word_ends(
    data: np.ndarray, text_bounds: np.ndarray, is_mark: np.ndarray
) -> np.ndarray:
    """Where a text ends, ASCII white space follows a character that is surely not white, or a mark follows a to z."""
    space = is_space(data)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = space[1:] & ~space[:-1]
    # All other white space has two bytes of which the first is C2, or three of which the first is E1 to E3.
    is_cut[2:] &= data[:-1] != 0xC2
    is_cut[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    after_letters = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    is_cut[after_letters[is_mark[data[after_letters]]]] = True
    is_cut[text_bounds] = True
    return np.flatnonzero(is_cut)
