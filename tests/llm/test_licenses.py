"""Test the license scan against a brute-force sliding-window match of every phrase."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.llm import queries
from segmentry.llm.licenses.scan import scan_licenses
from segmentry.llm.licenses.templates import LicenseTemplate
from segmentry.llm.licenses.words import tokenize_column
from tests.llm.made_up import EDGE_CASE_TEXTS, to_multiset, documents, generate_text

LICENSE_NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def words_of(text: str | None) -> list[str]:
    normalized = "".join(
        c if not c.isascii() else c.lower() if c.isalnum() else " " for c in text or ""
    )
    return list(filter(None, normalized.split(" ")))


def brute_force_best_scores(texts: list[str], notices: dict[str, str]) -> Counter:
    """Return (text index, label, best score) tuples by scoring every notice at every start offset."""
    tokenized_texts = list(map(words_of, texts))
    best_scores = {}
    for label, notice in notices.items():
        notice_words, phrases = words_of(notice), [
            words_of(phrase) for phrase in re.findall(r"\[(.*?)]", notice)
        ]
        idf = [
            1
            + math.log(
                (1 + len(tokenized_texts))
                / (1 + sum(word in words for words in tokenized_texts))
            )
            for word in notice_words
        ]
        anchors = sorted(
            (pos for pos, word in enumerate(notice_words) if word in sum(phrases, [])),
            key=lambda pos: -idf[pos],
        )[:3]
        band = 2 + math.isqrt(len(notice_words))
        for doc_id, words in enumerate(tokenized_texts):
            for start in range(-len(notice_words), len(words)):
                windows = [
                    words[max(start + pos - band, 0) : max(start + pos + band + 1, 0)]
                    for pos in range(len(notice_words))
                ]
                matched_anchors = [
                    pos for pos in anchors if notice_words[pos] in windows[pos]
                ]
                span_text = " ".join(
                    [
                        "",
                        *words[max(start - band, 0) : start + len(notice_words) + band],
                        "",
                    ]
                )
                score = sum(
                    weight
                    for weight, word, window in zip(
                        idf, notice_words, windows, strict=True
                    )
                    if word in window
                )
                if (
                    2 * len(matched_anchors) > len(anchors)
                    and dict(enumerate(words)).get(start + matched_anchors[0])
                    == notice_words[matched_anchors[0]]
                    and all(f" {' '.join(phrase)} " in span_text for phrase in phrases)
                    and score >= 0.6 * sum(idf)
                ):
                    best_scores[doc_id, label] = max(
                        best_scores.get((doc_id, label), 0), round(score / sum(idf), 6)
                    )
    return Counter((*key, score) for key, score in best_scores.items())


def perturb_text(text: str, rng: random.Random, rate: float) -> str:
    words = (
        rng.choice(["", "other", f"{word} extra"]) if rng.random() < rate else word
        for word in text.split()
    )
    return " ".join(words)


def expected_license_mentions(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    mentions = [
        (pos, label)
        for label, phrase in (
            (label, name.split()) for label, name in LICENSE_NAMES.items()
        )
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        doc_id,
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_license_mentions(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "GNU General",
        "public",
        "License",
        "apache",
        "CC",
        "by",
        "MIT",
        "licenseé",
        "MİT",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "gnu_general-PUBLIC\nlicense",
        "mit",
        "license mit",
        "cc by",
        "cc by " * 2000,
    ]
    texts += [
        "".join(rng.choice(fragments) + rng.choice(" -\n/") for _ in range(40))
        for _ in range(150)
    ]
    rows = [*enumerate(texts), (None, "MIT License"), (0, "cc by"), (0, "cc by")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.license_scan(spark, str(tmp_path))
    assert to_multiset(result_df, *result_df.columns[:6]) == Counter(
        expected_license_mentions(*row) for row in rows
    )
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(
            row.labels.split(",")
        ) and row.score == bool(row.n_base)


def test_tokenizer_lowercases_only_ascii_letters(spark):
    rng = random.Random(0)
    ascii_chars = [*map(chr, range(128))]
    alphabets = ascii_chars, [*ascii_chars, *"\u212aİÉß\x80\xa0\U0001d400" * 4]
    texts = [
        None,
        "",
        *("".join(rng.choices(alphabet, k=30)) for alphabet in alphabets * 100),
    ]
    for text, words in (
        documents(spark, enumerate(texts))
        .select("text", tokenize_column(F.col("text")))
        .collect()
    ):
        assert words == words_of(text)


def test_matching_tolerates_substitutions_but_requires_key_phrases(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    texts = [
        f"{generate_text(1, 30)} {notice} that the following conditions are met",
        notice.replace("modification", "changes") + " that the terms below are met",
        notice.replace("binary", "object"),
        "Redistribution and use in source and binary forms is a topic of some debate",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    matches = [row.matches for row in scanned_df.orderBy("doc_id").collect()]
    assert [
        sorted({match.label for match in doc_matches}) for doc_matches in matches
    ] == [
        ["bsd"],
        ["bsd"],
        [],
        [],
        ["all-rights-reserved", "cc-by", "cc-by-nc"],
        ["gpl", "gpl-3.0"],
    ]
    assert (matches[0][0].start, matches[0][0].length, matches[0][0].score) == (
        30,
        21,
        1.0,
    )
    assert 0.6 < matches[1][0].score < 0.9


def test_matching_tolerates_inserted_and_deleted_words(spark):
    texts = [
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
        "hereby granted",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of this software "
        "and associated documentation files",
    ]
    matches_df = scan_licenses(documents(spark, enumerate(texts))).select(
        "doc_id", F.inline("matches")
    )
    assert to_multiset(matches_df, "doc_id", "label") == Counter(
        [(0, "isc"), (1, "mit")]
    )


def test_labels_and_scores_of_perturbed_notices_match_brute_force(spark, any_size):
    # These notices are synthetic test data.
    notices = {
        f"own-{n}": f"{generate_text(n, 3 * n)} [{generate_text(-n, 2)}] {generate_text(n + 9, 9)} [grant {n}]"
        for n in range(1, 5)
    }
    rng = random.Random(2)
    perturbed_notices = (
        perturb_text(rng.choice(list(notices.values())), rng, n % 5 / 10)
        for n in range(150)
    )
    texts = [
        f"{generate_text(n, n % 3 * 20)} {notice}"
        for n, notice in enumerate(perturbed_notices, 100)
    ]
    scanned_df = scan_licenses(
        documents(spark, enumerate(texts)),
        [LicenseTemplate(*notice) for notice in notices.items()],
    )
    actual = to_multiset(
        scanned_df.select("doc_id", F.inline("matches"))
        .groupBy("doc_id", "label")
        .max("score")
    )
    assert actual == brute_force_best_scores(texts, notices) and 50 < len(actual) < 150


def test_index_scales_to_hundreds_of_full_license_texts(spark):
    # These licenses are synthetic test data.
    bodies = [
        (generate_text(n, 500), f"[the licence of house {n}]", generate_text(-n, 500))
        for n in range(1, 201)
    ]
    templates = [
        LicenseTemplate(f"house-{n}", " ".join(body))
        for n, body in enumerate(bodies, 1)
    ]
    rng = random.Random(3)
    texts = [
        f"{perturb_text(prefix, rng, 0.05)} {key_phrase} {perturb_text(suffix, rng, 0.05)}"
        for prefix, key_phrase, suffix in bodies[:3]
    ]
    scanned_df = scan_licenses(
        documents(spark, enumerate([*texts, bodies[5][1]], 1)), templates
    )
    matches_df = scanned_df.select("doc_id", F.inline("matches")).filter(
        "score > 0.9 OR doc_id = 4"
    )
    assert to_multiset(matches_df, "doc_id", "label") == Counter(
        (n, f"house-{n}") for n in (1, 2, 3)
    )


def test_scan_tokenizes_once_and_shuffles_only_matches(spark, small_dir, capsys):
    queries.license_scan(spark, small_dir).filter("labels <> ''").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan
    (exchange_input,) = re.findall(r"\) Exchange\nInput \[\d+]: (.*)", plan)
    assert re.findall(r"(\w+)#", exchange_input) == ["row", "doc_id", "n_words", "buf"]


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(InvalidOptionError):
        LicenseTemplate("own", "some words")
