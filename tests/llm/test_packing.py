"""Test that sequence packing round-trips the tokenizer's token IDs exactly."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from segmentry.errors import MissingInputError
from segmentry.llm import queries
from segmentry.llm.packing.sequences import assemble_sequences, pack_documents
from segmentry.llm.packing.tiers import balance_steps, pack_sequences
from segmentry.llm.packing.tokens import Encoder
from tests.llm.made_up import EDGE_CASE_TEXTS, to_multiset, documents, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　aZé×ÿ中7.,'!<|>#",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER}"


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_file, name):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_gaps_are_filled_from_shorter_tiers():
    windows = pack_sequences([20, 11, 7, 3, 3], tiers=(4, 8, 16))
    layout = [
        (window.tier, [(piece.document, piece.length) for piece in window.pieces])
        for window in windows
    ]
    assert layout == [
        (16, [(0, 16)]),
        (16, [(1, 11), (0, 4), (3, 1)]),
        (8, [(2, 7), (3, 1)]),
        (4, [(4, 3), (3, 1)]),
    ]


def test_attention_cost_is_balanced_across_ranks_in_each_step():
    windows = pack_sequences(
        np.random.default_rng(0).geometric(1 / 300, 5000).tolist(), (256, 512, 1024)
    )
    costs_by_step = defaultdict(Counter)
    tiers_by_step = defaultdict(set)
    for step, rank, window in balance_steps(windows, ranks=8, rank_tokens=1024):
        costs_by_step[step][rank] += window.attention_cost
        tiers_by_step[step].add(window.tier)
    assert {tuple(step_tiers) for step_tiers in tiers_by_step.values()} == {
        (256,),
        (512,),
        (1024,),
    }
    synchronized_cost = sum(
        8 * max(rank_costs.values()) for rank_costs in costs_by_step.values()
    )
    assert synchronized_cost < 1.03 * sum(
        rank_costs.total() for rank_costs in costs_by_step.values()
    )


def test_sequences_contain_every_token_exactly_once(spark, tokenizer_file):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n, 7 * n, "bb") for n in range(120)),
                "a<|endoftext|> b",
            ]
        )
    )
    docs = documents(spark, texts.items())
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = pack_documents(docs, tokenizer_file, pool_bytes=100_000)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, pad_id=9).collect()
    }

    reconstructed = defaultdict(list)
    token_counts = Counter()
    for piece in pieces.orderBy("doc_id", "start").collect():
        assert piece.start == len(reconstructed[piece.doc_id])
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        reconstructed[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
        token_counts[piece.sequence_id] += piece.length
    assert reconstructed == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for n, text in texts.items()
    }
    for sequence_id, row in sequences.items():
        padding = np.frombuffer(row.ids, "<u4")[token_counts[sequence_id] :]
        assert padding.tolist() == [9] * (row.tier - sum(row.piece_lengths))
    assert token_counts.total() > 0.99 * sum(row.tier for row in sequences.values())
    assert to_multiset(
        pack_documents(docs.repartition(3), tokenizer_file, pool_bytes=100_000)
    ) == to_multiset(pieces)


def test_packs_duplicate_rows_and_null_ids(spark, tokenizer_file):
    docs = documents(spark, [(1, "one two")] * 900 + [(None, "three")])
    pieces = pack_documents(
        docs, tokenizer_file, tiers=[8], pool_bytes=10_000
    ).toPandas()
    assert pieces.fillna(-1).groupby("doc_id")["length"].sum().to_dict() == {
        1: 2700,
        -1: 2,
    }
    assert pieces.groupby("sequence_id")["length"].sum().max() == 8


def test_document_copies_are_numbered_and_assigned_to_separate_steps(
    spark, tokenizer_file
):
    rows = [(n, generate_text(n, 20 + n)) for n in range(300)]
    pieces = pack_documents(
        documents(spark, rows + rows[::2]), tokenizer_file, pool_bytes=100_000
    ).toPandas()
    copies = pieces.groupby(["doc_id", "copy"]).agg(
        packed=("length", "sum"), tokens=("doc_tokens", "max")
    )
    assert list(copies.index) == [
        (n, copy) for n in range(300) for copy in range(2 - n % 2)
    ]
    assert (copies["packed"] == copies["tokens"]).all()
    assert (
        pieces[pieces["copy"] == 0]["step_id"].max()
        < pieces[pieces["copy"] == 1]["step_id"].min()
    )


def test_handles_empty_input_and_raises_on_missing_tokenizer(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file).count() == 0
    with pytest.raises(MissingInputError):
        pack_documents(documents(spark, []), f"{tokenizer_file}.absent")


def test_sample_corpus_checksums_match_reference_tokenizer(
    spark, small_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for n, text in texts
    }
    pieces = queries.packed_sequences(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
