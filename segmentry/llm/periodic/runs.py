"""Detect periodic runs in documents, such as loops in generated text and repeated menus, separators or spam.

Runs never span texts, so the corpus is read once with no shuffle. All runs are found by the suffix automaton. A short
window of words (an n-gram) that is unique within its text cannot lie inside a run, so the automaton is restarted after
each such window. This misses no runs and bounds the automaton's size by the length of the repetitive spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.llm.common.arrays import (
    GOLDEN_GAMMA,
    factorize,
    bounds_to_row_indices,
    run_bounds,
)
from segmentry.llm.common.batches import make_text_udf
from segmentry.llm.common.steps import select_id_and_text
from segmentry.llm.common.words import TokenizedTexts, window_hashes
from segmentry.llm.periodic.automaton import find_maximal_repetitions

_RUNS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
)
_RESULT_SCHEMA = "n_words long, n_dropped long, runs array<struct<start long, length long, period long>>, text binary"


def collapse_runs(
    docs: DataFrame, *, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Find all periodic runs in each text and collapse each run to its first period.

    A run is a span of at least ``min_words`` words that repeats its minimal period at least ``min_repeats`` times and
    cannot be extended in either direction. Words are compared exactly. Runs may overlap or be nested.

    Returns one row per input row: ``doc_id``; ``n_words``; ``runs``, each with ``start`` (zero-based word offset),
    ``length`` and ``period``, sorted by start and then period; ``text``, with every word after the first period of any
    run removed along with its trailing whitespace; and ``n_dropped``, the number of words removed.

    A null or empty text has no runs and is returned unchanged. Ids are passed through, so they may be null or
    duplicated. Other columns are ignored, and an empty input produces an empty result. Each text is processed by a
    single task in O(n log n) time, using about 600 bytes per word of its longest repetitive span.
    """
    if min_repeats < 2 or min_words < 2:
        raise InvalidOptionError(
            "A run has at least two words and holds its period at least twice."
        )
    collapse_udf = make_text_udf(
        lambda texts: _collapse_block(texts, min_words, min_repeats), _RESULT_SCHEMA
    )
    analysed_df = select_id_and_text(docs).withColumn(
        "found", collapse_udf(F.col("text").cast("binary"))
    )
    collapsed_text = F.coalesce(F.col("found.text").cast("string"), "text").alias(
        "text"
    )
    return analysed_df.select(
        "doc_id", "found.n_words", "found.runs", collapsed_text, "found.n_dropped"
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _collapse_block(
    texts: pa.Array, min_words: int, min_repeats: int
) -> dict[str, object]:
    """Compute the result fields for a batch of texts. ``text`` is null where the input is unchanged."""
    words = TokenizedTexts.of(texts)
    runs = [[] for _ in texts]
    # Every window of this size inside a run has a duplicate one period before or after it.
    window_size = min(
        max(min_words, min_repeats * period) - 2 * period + 1
        for period in range(1, min_words)
    )
    for row, span_start, span_end in _find_candidate_spans(words, window_size):
        offset = int(words.bounds[row])
        span_words = (
            words.data[
                words.starts[offset + span_start] : words.ends[offset + span_end - 1]
            ]
            .tobytes()
            .split()
        )
        for start, length, period in find_maximal_repetitions(span_words):
            if length >= max(min_words, min_repeats * period):
                runs[row].append((span_start + start, length, period))

    dropped_spans = list(map(_spans_to_drop, runs))
    return {
        "n_words": words.counts,
        "n_dropped": [
            sum(end - start for start, end in spans) for spans in dropped_spans
        ],
        "runs": pa.array(runs, _RUNS_TYPE),
        "text": pa.array(
            [
                words.without(row, spans) if spans else None
                for row, spans in enumerate(dropped_spans)
            ],
            "binary",
        ),
    }


def _find_candidate_spans(
    words: TokenizedTexts, window_size: int
) -> Iterator[tuple[int, int, int]]:
    """Return ``(row, start, end)`` for each span of words in which every window has a duplicate.

    Hash collisions can only widen the spans. A second pass looks for duplicates within each span, which filters out
    lines that only recur elsewhere in the text.
    """
    hashes, bounds = window_hashes(words.hashes(), words.bounds, window_size)
    rows = bounds_to_row_indices(bounds)
    positions = np.arange(len(hashes))
    span_bounds = bounds
    for _ in range(2):
        codes, _ = factorize(
            hashes[positions]
            + bounds_to_row_indices(span_bounds).astype(np.uint64) * GOLDEN_GAMMA
        )
        positions = positions[np.bincount(codes)[codes] > 1]
        span_bounds = run_bounds(rows[positions], positions - np.arange(len(positions)))
    first = positions[span_bounds[:-1]]
    last = positions[span_bounds[1:] - 1]
    offsets = bounds[rows[first]]
    return zip(
        rows[first].tolist(),
        (first - offsets).tolist(),
        (last - offsets + window_size).tolist(),
        strict=True,
    )


def _spans_to_drop(runs: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans
