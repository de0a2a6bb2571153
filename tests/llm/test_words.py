"""Test that words and their hashes map one-to-one."""

from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentry.llm.common.words import TokenizedTexts
from tests.llm.made_up import split_words

TEXT_FRAGMENTS = [*"ab \n\x00é😀", "a" * 7, "a" * 8, "b" * 31]


def assert_word_hashes_are_one_to_one(*batches: list[str | None]) -> None:
    words = [word for batch in batches for text in batch for word in split_words(text)]
    hashes = [
        value
        for batch in batches
        for value in TokenizedTexts.of(pa.array(batch, pa.string())).hashes().tolist()
    ]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    )
)
def test_hash_depends_only_on_the_word(texts):
    assert_word_hashes_are_one_to_one(
        texts, *([word] for text in texts for word in split_words(text))
    )


def test_hash_is_sensitive_to_every_byte_and_word_length():
    single_byte_variants = [
        "x" * prefix_len + char + "x" * suffix_len
        for prefix_len, suffix_len, char in product(range(70), range(70), "xy\x00")
    ]
    assert_word_hashes_are_one_to_one(
        single_byte_variants, [" ".join(map(str, range(200_000)))]
    )
