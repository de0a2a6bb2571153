"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from segmentry.llm import queries
from segmentry.llm.common.batches import rebatch_by_key
from segmentry.llm.common.components import ConnectedComponents
from segmentry.llm.near_duplicates import join
from segmentry.llm.near_duplicates.join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from segmentry.llm.near_duplicates.shingles import sketch
from segmentry.llm.near_duplicates.trees import LshForest
from segmentry.operators.common.sizing import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def find_connected_components(ids, edges) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id in ids}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def brute_force_near_duplicates(texts: dict[int, str]) -> Counter:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b]) > 0
    ]
    roots = find_connected_components(shingles, edges)
    return Counter(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def assign_random_ids(texts: list) -> dict[int, str]:
    return dict(
        zip(
            random.Random(0).sample(range(-1000, 10**6), len(texts)), texts, strict=True
        )
    )


def test_groups_match_brute_force(spark, any_size):
    vocabulary = [f"w{n}" for n in range(400)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A  B\nC D", "É È 中 😀\x00X"]
    texts += [
        replace_random_words(generate_text(n // 4, 120), n, n % 7) for n in range(120)
    ]
    texts += [" ".join(vocabulary[start : start + 104]) for start in range(0, 280, 14)]
    # Jaccard threshold boundary: a pair sharing 75 of 100 shingles matches, but one sharing 74 does not.
    texts += [
        " ".join(f"{word}-{n}" for word in vocabulary[:size])
        for n in range(20)
        for size in (104, 78 + n % 2)
    ]
    texts_by_id = assign_random_ids(
        [
            *texts,
            generate_text("long", 20_000),
            replace_random_words(generate_text("long", 20_000), 1, 300),
        ]
    )
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, texts_by_id.items()))
    ) == brute_force_near_duplicates(texts_by_id)


def test_oversized_nodes_split_without_losing_matches(spark):
    near_duplicates = [
        replace_random_words(generate_text("hot", 100), n, 1 + n % 3)
        for n in range(150)
    ]
    templated_texts = [
        f"{generate_text('template', 60)} {generate_text(n, 6 + n % 30)}"
        for n in range(100)
    ]
    texts_by_id = assign_random_ids(
        [*near_duplicates, *templated_texts, *[generate_text("same", 30)] * 100]
    )
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, texts_by_id.items()), leaf_size=24)
    ) == brute_force_near_duplicates(texts_by_id)


def test_finds_near_duplicates_in_templated_pages_with_bounded_shuffle(
    spark, monkeypatch
):
    pages = [
        f"{generate_text('template', 240)} {generate_text(n, 60)}" for n in range(3000)
    ]
    injected_duplicates = {
        5000 + n: replace_random_words(pages[n], n, n) for n in range(1, 14)
    }
    shuffled_counts = []
    original_confirm = join._SimilarityJoin._confirm
    monkeypatch.setattr(
        join._SimilarityJoin,
        "_confirm",
        lambda *args: shuffled_counts.append(args[2]) or original_confirm(*args),
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, [*enumerate(pages), *injected_duplicates.items()])
    )
    assert sum(shuffled_counts) < 2.1 * len(pages) and len(shuffled_counts) <= 3
    assert to_multiset(
        groups_df.filter("doc_id < 99 OR doc_id > 5000")
    ) == brute_force_near_duplicates(dict(enumerate(pages[:99])) | injected_duplicates)
    assert groups_df.filter("doc_id BETWEEN 99 AND 5000 AND NOT kept").isEmpty()


def test_dense_clusters_near_threshold_match_brute_force(spark, any_size):
    def make_page(n: int) -> str:
        return f"{generate_text(f'site {n % 2}', 100)} {generate_text(f'box {n % 14}', 12)} {generate_text(n, 16 + n % 23 if n > 1 else 6)}"

    texts_by_id = assign_random_ids(list(map(make_page, range(400))))
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, texts_by_id.items()))
    ) == brute_force_near_duplicates(texts_by_id)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    docs = documents(
        spark,
        [
            (5, text),
            (5, text),
            (7, text),
            (8, other_text),
            (None, text),
            (9, None),
            (10, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs, find_near_duplicate_groups(docs))
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        [(5,), (8,), (None,), (9,), (10,)]
    )


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_near_duplicates(texts)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_estimate_jaccard_similarity(size):
    unions = (
        np.random.default_rng(size).integers(2**63, size=(200, size)).astype(np.uint64)
    )
    estimates = (sketch(list(unions)) == sketch(list(unions[:, : size * 3 // 4]))).mean(
        axis=1
    )
    assert abs(estimates.mean() - 0.75) < 0.01 and estimates.std() < 0.045


def test_higher_recall_requires_more_trees():
    assert [LshForest(0.75, recall).trees for recall in (0.4, 0.9, 0.999)] == [1, 4, 12]
    assert LshForest(1.0, 0.999).trees == 1


def test_connected_components_merge_across_edge_batches(spark):
    ids = random.Random(3).sample(range(500), 60)
    edges = [*pairwise(ids[:40]), *pairwise(sorted(ids[40:])), (7000, 7000)]
    components = ConnectedComponents.unlinked(spark)
    for batch in (edges[::2], edges[1::2]):
        components = components.linked(
            create_local_df(spark, batch, "a bigint, b bigint")
        )
    expected = {
        member: root
        for member, root in find_connected_components([*ids, 7000], edges).items()
        if member != root
    }
    assert dict(components.labels.select("member", "root").collect()) == expected


def test_rebatching_splits_on_key_boundaries():
    keys = [[1, 1], [], [1, 2], [3], [3], [4, 5]]
    rebatched = rebatch_by_key(
        (
            pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
            for batch_keys in keys
        ),
        "key",
    )
    assert [batch["key"].to_pylist() for batch in rebatched] == [
        [1, 1, 1],
        [2],
        [3, 3, 4],
        [5],
    ]


def test_plan_size_estimate_stays_bounded_for_long_edge_chain(spark):
    edges_df = create_local_df(spark, pairwise(range(200)), "a bigint, b bigint")
    labels_df = ConnectedComponents.unlinked(spark).linked(edges_df).labels
    assert sorted(labels_df.collect()) == [(member, 0) for member in range(1, 200)]
    assert (
        len(str(labels_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 30
    )


def test_broadcasts_are_released_between_search_steps(spark, monkeypatch):
    release_calls = []
    text = " ".join(f"word{n}" for n in range(100))
    monkeypatch.setattr(join, "release_broadcasts", release_calls.append)
    docs = create_local_df(
        spark, [(1, text), (2, f"{text} more")], "doc_id bigint, text string"
    )
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            docs, find_near_duplicate_groups(docs)
        ).collect()
    ] == [1]
    assert len(release_calls) > 1
