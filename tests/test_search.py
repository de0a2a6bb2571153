"""Tests that searches give the same results on every regex engine and never overflow the stack or hang."""

import sys

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from segmentry.operators.common.sizing import create_local_df
from segmentry.operators.patterns import (
    normalize_pattern,
    normalize_text,
    to_re2_pattern,
    to_jvm_pattern,
)
from segmentry.operators.search import matches, run_searches
from tests.made_up import EDGE_CASE_NAMES

SEARCHABLE_NAMES = [
    *EDGE_CASE_NAMES,
    "a" * 20_000,
    "a" * 20_000 + "1",
    "a𝒜" * 10_000,
    "R2-D2",
    ":]",
    "a&b",
]
SIMPLE_PATTERNS = [
    r"^\w+$",
    "break$",
    "lone.return",
    "QUÉÑ",
    r"\bzoë\b",
    r"^[a-z\d-]{2,5}$",
]
SIMPLE_PATTERNS += [
    r"^\p{L}*\d",
    r"^(two|one)?\s",
    "^.*$",
    "^[[:alpha:]]",
    "[a&&b]",
    r"^\w{3,}$",
]
COMPLEX_PATTERNS = [
    r"^(\w|\s)+$",
    r"^(\p{L}|\s)+$",
    r"(?P<word>long) (?P=word)",
    "{|#",
    "o.*e.*s",
]


def saved_searches(spark, patterns):
    rows = [(search_id, "Name", pattern) for search_id, pattern in enumerate(patterns)]
    return create_local_df(
        spark, rows, "search_id bigint, search_by string, search_text string"
    )


def test_saved_searches_match_python_regex_even_on_very_long_names(spark):
    learners_df = create_local_df(spark, zip(SEARCHABLE_NAMES), "user_name string")
    patterns = SIMPLE_PATTERNS + COMPLEX_PATTERNS
    malformed_patterns = ["(", "*a", "a{99999999999}", "[z-a]", r"\p{Nothing}"]
    results = sorted(
        run_searches(
            saved_searches(spark, patterns + malformed_patterns), learners_df
        ).collect()
    )
    assert results == [
        (search_id, name)
        for search_id, pattern in enumerate(patterns)
        for name in sorted(name for name in SEARCHABLE_NAMES if name is not None)
        if regex.search(pattern, name, regex.IGNORECASE)
    ]
    only_letters_id, starts_with_letter_id = (
        patterns.index(pattern) for pattern in (r"^(\p{L}|\s)+$", "^[[:alpha:]]")
    )
    assert {(only_letters_id, "a" * 20_000), (starts_with_letter_id, "Морана")} <= set(
        results
    )
    assert not {
        (only_letters_id, "a" * 20_000 + "1"),
        (starts_with_letter_id, ":]"),
    } & set(results)


@pytest.mark.parametrize("pattern", SIMPLE_PATTERNS + COMPLEX_PATTERNS)
def test_only_complex_patterns_use_a_python_udf(spark, capsys, pattern):
    spark.range(1).selectExpr("string(id) AS user_name").filter(
        matches("Name", pattern)
    ).explain()
    assert ("Python" in capsys.readouterr().out) == (pattern in COMPLEX_PATTERNS)


def test_every_name_matches_itself_in_literal_search(spark):
    for name in filter(None, EDGE_CASE_NAMES):
        learner_df = create_local_df(spark, [(name,)], "user_name string")
        assert not learner_df.filter(
            matches("Name", name, literal=True)
        ).isEmpty(), name


def test_all_engines_agree_on_every_cased_letter(spark):
    letters = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if len({c, c.lower(), c.upper(), c.casefold()}) > 1
    )
    char_patterns = [
        *normalize_pattern(letters),
        "[a-z]",
        "[^ß-ÿ]",
        r"\w",
        r"\p{Lu}",
        r"[^\Wi]",
    ]

    def find_matching_letters(pattern: str) -> list[str]:
        return [
            letters[match.start()]
            for match in regex.finditer(
                pattern, normalize_text(letters), regex.IGNORECASE
            )
        ]

    expected_unmatched = [
        letters.translate(dict.fromkeys(map(ord, find_matching_letters(pattern))))
        for pattern in char_patterns
    ]
    re2_unmatched = (
        pc.replace_substring_regex(letters, to_re2_pattern(pattern), "").as_py()
        for pattern in char_patterns
    )
    assert not [
        c
        for c, actual, expected in zip(
            char_patterns, re2_unmatched, expected_unmatched, strict=True
        )
        if actual != expected
    ]

    jvm_patterns_df = create_local_df(
        spark,
        [(c, to_jvm_pattern(c)) for c in char_patterns],
        "character string, pattern string",
    )
    jvm_matches = jvm_patterns_df.selectExpr(
        "character", f"regexp_extract_all('{letters}', pattern, 0)"
    ).collect()
    assert not [c for c, matched in jvm_matches if matched != find_matching_letters(c)]


def test_case_folding_is_consistent_across_equivalent_patterns(spark):
    letters = "ßẞiIıİsſkKσς"
    templates = ["^{}", "^({})+", r"^({})\1?"]
    patterns = [template.format(letter) for letter in letters for template in templates]
    learners_df = create_local_df(spark, zip(letters), "user_name string")
    results = run_searches(saved_searches(spark, patterns), learners_df).collect()
    names = [
        {name for result_id, name in results if result_id == search_id}
        for search_id in range(len(patterns))
    ]
    assert names[0::3] == names[1::3] == names[2::3]
    assert names[0::3] == [
        set(variants)
        for variants in ("ßẞ", "iIıİ", "sſ", letters[8:10], "σς")
        for _ in variants
    ]


REGEX_FRAGMENTS = [
    *"aAß.^$|()?*+ 𝒜",
    "(?:",
    "(?=",
    "(?!",
    "{2}",
    "{1,2}",
    "{1,}",
    "[^a]",
    r"\w",
    r"\S",
    r"\b",
    r"\B",
    r"\n",
]
REGEX_INPUTS = [
    "",
    "a",
    "aA",
    "a\n",
    "\n",
    "a\n\n",
    "ẞ a",
    "𝒜",
    "a𝒜 ",
    "😀a",
    "aaa\rb",
    "ë",
]


@settings(deadline=None, max_examples=400, derandomize=True)
@given(parts=st.lists(st.sampled_from(REGEX_FRAGMENTS), min_size=1, max_size=6))
def test_pattern_translation_preserves_semantics(spark, parts):
    try:
        compiled = regex.compile(pattern := "".join(parts), regex.IGNORECASE)
    except regex.error:
        return
    expected = [bool(compiled.search(value)) for value in REGEX_INPUTS]
    if translated := to_re2_pattern(pattern):
        assert (
            pc.match_substring_regex(pa.array(REGEX_INPUTS), translated).to_pylist()
            == expected
        )
    if translated := to_jvm_pattern(pattern):
        jvm_pattern = spark._jvm.java.util.regex.Pattern.compile(translated)
        assert [jvm_pattern.matcher(value).find() for value in REGEX_INPUTS] == expected


def test_catastrophic_backtracking_does_not_hang_the_job(spark, caplog):
    names = ["a" * 60, "a" * 50_000 + "!", "aa"]
    learners_df = create_local_df(spark, zip(names), "user_name string").coalesce(1)
    redos_patterns = ["^(a|aa)+$", ".*.*.*.*.*.*[bc]", "^" + "a?" * 60 + "a" * 60 + "$"]
    backreference_pattern = r"^(a|aa)+\1$"
    results_df = run_searches(
        saved_searches(spark, [*redos_patterns, backreference_pattern]), learners_df
    )
    assert sorted(results_df.collect()) == [(0, "aa"), (0, "a" * 60), (2, "a" * 60)]
    assert "Saved search 3 finds nothing: It backtracks too much" in caplog.text
    with pytest.raises(SparkRuntimeException, match="was given up"):
        learners_df.filter(matches("Name", backreference_pattern)).collect()
