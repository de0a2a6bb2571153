"""Test mix targets against hand-computed allocations, and sampling against weighted sampling properties."""

import math
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.llm import queries
from segmentry.llm.mixing import apply_mix, plan_mix
from tests.llm.made_up import EDGE_CASE_TEXTS, to_multiset, documents, split_words


def compute_expected_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    targets, uncapped = {}, set(sizes)
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: 2 * sizes[source] for source in capped}
        uncapped -= capped


def test_computes_targets_and_epochs_and_applies_mix(spark, any_size):
    # In code point order, the sources get weights 5, 2, 1, 5 and 2. The total budget is 1.5 * 2,000 words.
    counts = {"": 10, "～": 60, "😀": 100, "😀x": 0, None: 30}
    rows = [
        ("w " * 10, source) for source, count in counts.items() for _ in range(count)
    ] + [(None, "😀x")]
    docs = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], "source string"
    )
    plan = plan_mix(docs, (5, 2, 1), budget_ratio=1.5)
    per_source_df = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("copies")
    )
    expected = [
        ("", 100, 200, 200, 2),
        ("～", 600, 1200, 1200, 2),
        ("😀", 1000, 1000, 1000, 1),
    ]
    assert to_multiset(per_source_df) == Counter(
        [*expected, ("😀x", 0, 0, 0, 0), (None, 300, 600, 600, 2)]
    )

    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df, "doc_id") == +Counter(
        {(row.doc_id,): row.copies for row in plan.collect()}
    )


def test_sampling_is_proportional_to_quality_and_deterministic(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'only' AS source", "'word' AS text"
    )
    options = {
        "budget_ratio": 1.05,
        "quality": F.expr("array(1D, 3D, NULL, double('nan'))[doc_id % 4]"),
    }
    plan = plan_mix(docs, {"only": 1, "absent": 9}, **options)
    upsampled_counts = Counter(
        doc_id % 4
        for doc_id, copies in to_multiset(plan, "doc_id", "copies")
        if copies == 2
    )
    assert (
        upsampled_counts.total() == 400
        and set(upsampled_counts) == {0, 1}
        and 2.2 < upsampled_counts[1] / upsampled_counts[0] < 3.8
    )
    assert plan.where("copies NOT IN (1, 2)").isEmpty()
    assert to_multiset(
        plan_mix(docs.repartition(5), {"only": 1}, **options)
    ) == to_multiset(plan)


def test_sampling_matches_sequential_selection_in_key_order(spark):
    def sampling_key(doc_id: int, text: str) -> float:
        state = 42
        text_hash = xxhash.xxh64_intdigest(text.encode(), 42)
        for part in (
            struct.pack("<i", 0),
            struct.pack("<q", doc_id),
            struct.pack("<Q", text_hash),
        ):
            state = xxhash.xxh64_intdigest(part, state)
        return -math.log(((state >> 12) + 0.5) / 2**52) / (1 + doc_id % 4)

    rows = [(n, "w " * (1 + n * n % 31)) for n in range(400)]
    remaining_budget = 0.37 * sum(len(split_words(text)) for _, text in rows)
    expected = Counter()
    for doc_id, text in sorted(rows, key=lambda row: sampling_key(*row)):
        expected[doc_id, 2 if len(split_words(text)) / 2 < remaining_budget else 1] = 1
        remaining_budget -= len(split_words(text))
    docs = documents(spark, rows).withColumn("source", F.lit("only"))
    assert (
        to_multiset(
            plan_mix(docs, [1], budget_ratio=1.37, quality=F.expr("1 + doc_id % 4")),
            "doc_id",
            "copies",
        )
        == expected
    )


def test_includes_edge_case_texts_and_null_or_duplicate_ids(spark):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "x y", "a"),
        (3, "one", "a"),
    ]
    docs = documents(spark, [*rows, (99, "left out", "b")], "source string")
    plan = plan_mix(docs, {"a": 1}, budget_ratio=9, max_epochs=3)
    expected = [
        (doc_id, len(split_words(text)), 3 * len(split_words(text)))
        for doc_id, text, _ in rows
    ]
    assert to_multiset(plan, "doc_id", "size", "taken") == Counter(
        [*expected, (99, 2, 0)]
    )
    assert apply_mix(docs, plan).count() == 3 * len(rows)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = documents(spark, [], "source string")
    assert apply_mix(empty_df, plan_mix(empty_df, [1])).count() == 0
    with pytest.raises(InvalidOptionError):
        plan_mix(empty_df, [1, -1])


def test_sample_corpus_matches_expected_allocation(spark, medium_dir):
    plan = queries.source_mix(spark, medium_dir).toPandas()
    sizes = plan.groupby("source")["size"].sum().to_dict()
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted(sizes))}
    targets = compute_expected_allocation(sizes, weights, 1.5 * plan["size"].sum())
    for source, rows in plan.groupby("source"):
        assert rows["target"].tolist() == pytest.approx([targets[source]] * len(rows))
        assert abs(rows["taken"].sum() - targets[source]) <= rows["size"].max() / 2
    assert (plan["taken"] <= 2 * plan["size"]).all()
