"""Test periodic run detection against a brute-force word comparison at every period."""

import random
from collections import Counter
from fractions import Fraction
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.llm.periodic.automaton import find_maximal_repetitions
from segmentry.llm.periodic.runs import collapse_runs, most_repeated_run
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, split_words


def brute_force_periodic_runs(words, min_words=6, min_repeats=4):
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_equal, group in groupby(
            a == b for a, b in zip(words, words[period:], strict=False)
        ):
            count = len(list(group))
            if is_equal and count >= period:
                min_period_by_span.setdefault((start, count + period), period)
            start += count
    runs = [
        (*span, period)
        for span, period in min_period_by_span.items()
        if span[1] >= max(min_words, min_repeats * period)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def get_most_repeated_run(runs):
    return max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)


def generate_nested_repeats(rng, depth=3):
    if not depth:
        return rng.choices(["a", "b", "A", "é", "c."], k=rng.randint(1, 3))
    return sum(
        (
            generate_nested_repeats(rng, depth - 1) * rng.choice([1, 1, 2, 4, 5])
            for _ in range(rng.randint(1, 2))
        ),
        [],
    )


def test_automaton_matches_brute_force_on_short_binary_sequences():
    for words in product("ab", repeat=11):
        assert find_maximal_repetitions(words) == brute_force_periodic_runs(words, 2, 2)


@settings(deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=150))
def test_automaton_matches_brute_force_on_random_sequences(words):
    assert find_maximal_repetitions(words) == brute_force_periodic_runs(words, 2, 2)


def test_automaton_matches_brute_force_on_highly_repetitive_fibonacci_word():
    previous, word = "a", "ab"
    while len(word) < 900:
        previous, word = word, word + previous
    assert find_maximal_repetitions(word) == brute_force_periodic_runs(word, 2, 2)


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (20, 3)])
def test_runs_and_collapsed_texts_match_brute_force(spark, limits):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(
            word + rng.choice([" ", "\n", " \t"])
            for word in generate_nested_repeats(rng)
        )
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "x " * 5,
        "x " * 6,
        "x y " * 3 + "x",
        f"{generate_text(1, 50)} {repetitive_texts[0]} {generate_text(2, 50)}",
    ]
    rows = [*enumerate(texts), (None, "x " * 9), (0, "x y " * 4), (0, "x y " * 4)]
    collapsed_df = collapse_runs(
        documents(spark, rows), min_words=limits[0], min_repeats=limits[1]
    )

    def compute_expected_row(doc_id, text):
        runs = brute_force_periodic_runs(words := split_words(text), *limits)
        remaining_words = remove_repeated_words(words, runs)
        return (
            doc_id,
            len(words),
            tuple(runs),
            tuple(remaining_words),
            len(words) - len(remaining_words),
            get_most_repeated_run(runs),
        )

    result_rows = collapsed_df.withColumn(
        "best", most_repeated_run(F.col("runs"))
    ).collect()
    actual = Counter(
        (*row[:2], tuple(row.runs), tuple(split_words(row.text)), *row[4:])
        for row in result_rows
    )
    assert actual == Counter(compute_expected_row(*row) for row in rows)


def test_collapse_preserves_surrounding_text_and_whitespace(spark):
    texts = [None, " a  b\n", "\tTitle\n" + "buy now, " * 5 + "\nEnd\n"]
    collapsed_df = collapse_runs(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert [row.text for row in collapsed_df.collect()] == [
        None,
        " a  b\n",
        "\tTitle\nbuy now, End\n",
    ]


def test_collapses_very_long_texts(spark):
    chapter = " ".join(f"w{n}" for n in range(50_000))
    collapsed_df = collapse_runs(
        documents(spark, enumerate(["x " * 200_000, f"{chapter}\n" * 4]))
    ).orderBy("doc_id")
    assert [(row.runs, row.text) for row in collapsed_df.collect()] == [
        ([(0, 200_000, 1)], "x "),
        ([(0, 200_000, 50_000)], f"{chapter}\n"),
    ]


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert collapse_runs(documents(spark, [])).isEmpty()
    with pytest.raises(InvalidOptionError):
        collapse_runs(documents(spark, []), min_repeats=1)
