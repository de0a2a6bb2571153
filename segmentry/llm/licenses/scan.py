"""Licence scanning with a positional index of rare words, using only built-in DataFrame functions.

The first pass computes the document frequency of each template word. Every template is then indexed by its keywords
with the highest inverse document frequency (IDF), along with their positions. The second pass joins each document's
occurrences of those words to the index. Each posting implies a candidate start position for its template, which is kept
if the template's other postings agree within a tolerance band. Only these candidates get a full word comparison and key
phrase check.

The index size depends on the templates, not the corpus. Only word counts and matches are shuffled, unless the index is
too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.functions.literals import array_literal
from segmentry.llm.common.steps import select_id_and_text
from segmentry.llm.licenses.index import LicenseIndex
from segmentry.llm.licenses.templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from segmentry.llm.licenses.words import tokenize_column


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    *,
    rare_words: int = 3,
    min_score: float = 0.6,
    slack: int = 2,
) -> DataFrame:
    """Find the licences named or quoted anywhere in each text of ``docs``. A template may be a full licence text.

    A template word is *aligned* if it occurs within the template's band of its expected position. The band is ``slack``
    plus the square root of the template's length, which allows for inserted or deleted words. Most of the
    ``rare_words`` that a template is indexed by must be aligned, and its key phrases must occur within that window. The
    score is the IDF-weighted fraction of aligned words and must be at least ``min_score``. An exact template has a band
    of 0, and all its occurrences are found regardless of word frequencies.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``matches``, a sorted array of ``start`` (a zero-based
    word offset) and ``length``, both accurate to within the band, ``label``, ``exact`` and ``score``. A null or empty
    text has no words and no matches, and empty input gives an empty result. Ids are passed through, so they may be null
    or duplicated, and other columns are ignored. IDF ties are broken by word order in the template. Each text is
    tokenized in a single task, which needs about 20 times the text's size in memory.
    """
    if not templates or rare_words < 1 or slack < 0:
        raise InvalidOptionError(
            "A scan needs a template, at least one rare word of each, and no negative slack."
        )
    tokenized = select_id_and_text(docs).select(
        "doc_id", _optimizer_barrier(tokenize_column(F.col("text"))).alias("words")
    )
    index = LicenseIndex.build(tokenized, templates, rare_words, slack)

    # The window starts one band before the template. ``clipped`` counts the positions cut off by the start of the text.
    window_start = F.expr("position - offset - band")
    clipped = F.greatest(-window_start, F.lit(0))
    window = F.slice(
        "passage",
        window_start + clipped - F.col("passage_start") + 1,
        F.expr("length + 2 * band") - clipped,
    )
    candidates = (
        _find_rare_word_hits(tokenized, index)
        .join(index.postings, "word", "left")
        .withColumn("clipped", clipped)
    )
    candidates = candidates.withColumn("stretch", _optimizer_barrier(window)).drop(
        "passage"
    )
    aligned = candidates.withColumn(
        "template", F.when(_most_postings_aligned(), F.col("template"))
    )
    verified = aligned.join(index.templates, "template", "left").withColumn(
        "match", _optimizer_barrier(_match_template())
    )
    matches = F.sort_array(
        F.collect_set(F.when(F.col("match.score") >= min_score, F.col("match")))
    )
    return (
        verified.groupBy("row", "doc_id", "n_words")
        .agg(matches.alias("matches"))
        .drop("row")
    )


def _optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into every expression that references it."""
    return F.explode(F.array(value))


def _find_rare_word_hits(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Return each ``position`` of a rare ``word`` with its surrounding ``passage``, or a null row if a document has none.

    Only documents that contain a rare word are scanned word by word. They are split into passages before the hits are
    exploded into rows, so that no row carries all the words of a long document.
    """
    reach = index.reach

    def is_rare(word: Column) -> Column:
        return word.isin(index.rare_words)

    def build_passage(block_start: Column) -> Column:
        start = F.greatest(block_start - reach, F.lit(0))
        positions = F.filter(
            F.sequence(block_start, block_start + reach - 1),
            lambda pos: is_rare(F.get("words", pos)),
        )
        words = F.slice("words", start + 1, 3 * reach)
        return F.struct(
            start.alias("passage_start"),
            words.alias("passage"),
            positions.alias("positions"),
        )

    block_starts = F.transform(
        "words", lambda word, pos: F.when(is_rare(word), pos - pos % reach)
    )
    has_hits = F.arrays_overlap("words", array_literal(index.rare_words, "string"))
    passages = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.when(
            has_hits,
            F.transform(F.array_distinct(F.array_compact(block_starts)), build_passage),
        ).alias("passages"),
    )
    hits = passages.select("*", F.inline_outer("passages")).withColumn(
        "position", F.explode_outer("positions")
    )
    return hits.withColumn(
        "word", F.get("passage", F.expr("position - passage_start"))
    ).drop("passages", "positions")


def _filter_aligned_terms(terms_col: str) -> Column:
    def is_aligned(term: Column) -> Column:
        start = term["offset"] - F.col("clipped")
        width = F.greatest(2 * F.col("band") + 1 + F.least(start, F.lit(0)), F.lit(0))
        return F.array_contains(
            F.slice("stretch", F.greatest(start, F.lit(0)) + 1, width), term["word"]
        )

    return F.filter(terms_col, is_aligned)


def _most_postings_aligned() -> Column:
    """Check that most postings are aligned and that this is the rarest of them, to avoid duplicate matches."""
    is_majority = 2 * (1 + F.size(_filter_aligned_terms("commoner"))) > 1 + F.size(
        "rarer"
    ) + F.size("commoner")
    return (F.size(_filter_aligned_terms("rarer")) == 0) & is_majority


def _match_template() -> Column:
    window_text = F.concat(F.lit(" "), F.array_join("stretch", " "), F.lit(" "))

    def build_match(aligned_terms: Column) -> Column:
        first_offset = F.array_min(aligned_terms["offset"])
        last_offset = F.array_max(aligned_terms["offset"])
        return F.struct(
            F.greatest(F.expr("position - offset") + first_offset, F.lit(0))
            .cast("bigint")
            .alias("start"),
            (last_offset - first_offset + 1).alias("length"),
            "label",
            "exact",
            F.round(
                F.aggregate(
                    aligned_terms, F.lit(0.0), lambda acc, term: acc + term["share"]
                ),
                6,
            ).alias("score"),
        )

    has_key_phrases = F.forall("phrases", lambda phrase: window_text.contains(phrase))
    return F.when(
        has_key_phrases,
        F.transform(F.array(_filter_aligned_terms("terms")), build_match)[0],
    )
