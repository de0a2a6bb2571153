"""Test substring deduplication by prefix doubling against a brute-force index of all word windows."""

import hashlib
import random
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from segmentry.errors import InvalidOptionError
from segmentry.llm import queries
from segmentry.llm.substrings import doubling, windows
from segmentry.llm.substrings.doubling import (
    find_duplicate_passages,
    remove_duplicate_passages,
    window_lengths,
)
from segmentry.llm.substrings.parcels import (
    ShuffleRouting,
    forward_messages,
    deserialize_windows,
)
from segmentry.sources import folders
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def find_duplicate_positions(texts: dict[int, str], window: int) -> dict[int, set[int]]:
    first_doc_by_window, duplicate_positions = {}, {}
    for doc_id in sorted(texts):
        words, duplicate_positions[doc_id] = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                duplicate_positions[doc_id].update(range(start, start + window))
    return duplicate_positions


def get_remaining_words(text: str | None, removed_positions: set[int]) -> list[str]:
    return [
        word
        for pos, word in enumerate(split_words(text))
        if pos not in removed_positions
    ]


def test_window_lengths_double_and_include_requested_window():
    assert list(islice(window_lengths(13), 4)) == [7, 13, 26, 52]
    assert list(islice(window_lengths(50), 5)) == [7, 13, 25, 50, 100]


def test_spans_texts_and_longest_repeats_match_brute_force(spark, any_size):
    rng = random.Random(1)
    passage = split_words(generate_text("shared", 60))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "echo " * 40,
        "echo " * 12,
        "echo " * 13,
        generate_text("twice", 20) * 2,
    ]
    texts += [
        f"{generate_text(n, 9)} {' '.join(passage[n : 12 + 2 * n])}\n{generate_text(-n, 5)}"
        for n in range(20)
    ]
    texts += [replace_random_words(" ".join(passage), n, n % 3) for n in range(9)] + [
        " ".join(passage).upper()
    ]
    texts += [" ".join(rng.choices("ab", k=90)) for _ in range(15)]
    texts_by_id = dict(
        zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True)
    )

    existing_names = set(folders.list_names(spark, folders.shared_folder(spark)))
    rows = remove_duplicate_passages(documents(spark, texts_by_id.items())).collect()
    positions_by_length = {
        length: find_duplicate_positions(texts_by_id, length)
        for length in (13, 26, 52, 104)
    }
    assert len(rows) == len(texts) and any(positions_by_length[52].values())
    for row in rows:
        doc_id = row.document.doc_id
        removed_positions = positions_by_length[13][doc_id]
        assert [
            pos for span in row.spans for pos in range(span.start, span.end)
        ] == sorted(removed_positions)
        assert (row.n_words, row.n_removed) == (
            len(split_words(texts_by_id[doc_id])),
            len(removed_positions),
        )
        assert split_words(row.document.text) == get_remaining_words(
            texts_by_id[doc_id], removed_positions
        )
        assert removed_positions or row.document.text == texts_by_id[doc_id]
        assert row.longest_repeat == max(
            [
                0,
                *(
                    length
                    for length in positions_by_length
                    if positions_by_length[length][doc_id]
                ),
            ]
        )
        assert row.document.spans == "mine"
    new_names = (
        set(folders.list_names(spark, folders.shared_folder(spark))) - existing_names
    )
    assert not any("scratch" in name for name in new_names)


def test_preserves_whitespace_and_skips_null_or_conflicting_ids(spark):
    rows = [
        (1, "a b c"),
        *[(2, " x\ta b c\n y  z ")] * 2,
        (None, "a b c"),
        (3, "a b c"),
        (3, "d e f"),
    ]
    trimmed_df = remove_duplicate_passages(
        documents(spark, [*rows, (4, "d e f")]), window=3, longest=3
    )
    expected = [
        (1, "a b c"),
        (2, " x\ty  z "),
        (2, " x\ty  z "),
        *rows[3:],
        (4, "d e f"),
    ]
    assert to_multiset(trimmed_df, "document.doc_id", "document.text") == Counter(
        expected
    )


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    hashed_windows = windows.seed_windows(
        np.arange(3000), pa.array([generate_text("hot", 7)] * 3000), 7
    )
    messages = windows.partition_by_fingerprint(
        *hashed_windows, ShuffleRouting(buckets=10, fan_out=10)
    )
    bucket_sizes = [
        len(deserialize_windows([messages.slice(row, 1)]))
        for row in range(len(messages))
    ]
    assert sum(bucket_sizes) == 3000 and max(bucket_sizes) < 400


def test_texts_of_one_repeated_word_do_not_skew_buckets():
    bucket_sizes = Counter()
    for doc_id in range(10):
        hashed_windows = windows.seed_windows(
            np.array([doc_id]), pa.array(["word " * 100_006]), 7
        )
        messages = windows.partition_by_fingerprint(
            *hashed_windows, ShuffleRouting(buckets=200, fan_out=200)
        )
        bucket_sizes.update(
            {
                bucket: len(deserialize_windows([messages.slice(row, 1)]))
                for row, bucket in enumerate(messages["address"])
            }
        )
    assert (
        bucket_sizes.total() == 1_000_000
        and max(bucket_sizes.values()) < 2 * bucket_sizes.total() / 200
    )


@pytest.mark.parametrize(
    ("buckets", "fan_out", "hops"),
    [(1, 2, 1), (255, 255, 1), (100, 9, 3), (16_000_000, 4096, 2)],
)
def test_routes_every_window_to_its_bucket_with_bounded_fan_out(buckets, fan_out, hops):
    sent_windows, hashes = windows.seed_windows(
        np.arange(-20, 20), pa.array([generate_text(n, 200) for n in range(40)]), 7
    )
    routing = ShuffleRouting(buckets, fan_out)
    batches = [routing.send(sent_windows, hashes)]
    assert len(routing.widths) == hops and len(batches[0]) <= fan_out
    for width in routing.widths[1:]:
        batches = [
            forward_messages(batch.slice(row, 1), width)
            for batch in batches
            for row in range(len(batch))
        ]
        assert max(map(len, batches)) <= fan_out
    received_windows = Counter(
        (bucket, window)
        for batch in batches
        for row, bucket in enumerate(batch["address"].to_pylist())
        for window in deserialize_windows([batch.slice(row, 1)]).tolist()
    )
    assert received_windows == Counter(
        zip((hashes % np.uint64(buckets)).tolist(), sent_windows.tolist(), strict=True)
    )


def test_multi_hop_shuffle_with_capped_task_count_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(doubling, "_PARCELS_PER_BLOCK", 2)
    monkeypatch.setattr(doubling, "_MAX_TASKS", 3)
    # Later doubling levels need fewer shuffle hops than the first.
    monkeypatch.setattr(doubling, "task_count", lambda *_: 2)
    texts = {
        n: f"{generate_text(n, 30)} {replace_random_words(generate_text(f'shared {n % 4}', 40), n, n % 3)}"
        for n in range(40)
    }
    rows = find_duplicate_passages(documents(spark, texts.items())).collect()
    actual_positions = {
        row.doc_id: {pos for span in row.spans for pos in range(*span)} for row in rows
    }
    assert (
        actual_positions
        == {
            doc_id: positions
            for doc_id, positions in find_duplicate_positions(texts, 13).items()
            if positions
        }
        != {}
    )


def test_handles_empty_input_and_rejects_invalid_options(spark):
    assert remove_duplicate_passages(documents(spark, [])).count() == 0
    with pytest.raises(InvalidOptionError):
        find_duplicate_passages(documents(spark, []), window=13, longest=12)


def test_digests_match_brute_force_on_sample_corpus_and_edge_cases(
    spark, small_dir, tmp_path
):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    texts |= dict(enumerate(EDGE_CASE_TEXTS, -len(EDGE_CASE_TEXTS)))
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter(
        (
            doc_id,
            len(removed_positions),
            hashlib.sha256(
                " ".join(get_remaining_words(texts[doc_id], removed_positions)).encode()
            ).hexdigest(),
        )
        for doc_id, removed_positions in find_duplicate_positions(texts, 13).items()
    )
    assert (
        to_multiset(
            queries.copied_passages(spark, str(tmp_path)),
            "doc_id",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )
