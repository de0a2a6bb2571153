"""Test the URL list as-of join against hand-computed cases and a replay of the entries. All hosts are fictitious."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from segmentry.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from segmentry.operators.common.sizing import create_local_df
from tests.llm.made_up import to_multiset


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2024, 9, 1) + timedelta(days=offset)


def create_entries_df(spark, rows):
    timestamped_rows = [
        (pattern, action, day(start), day(end)) for pattern, action, start, end in rows
    ]
    schema = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
    return create_local_df(spark, timestamped_rows, schema).withColumn(
        "interval_id", F.lit("mine")
    )


def create_captures_df(spark, rows):
    timestamped_rows = [
        (page_id, url, day(fetch_day)) for page_id, url, fetch_day in rows
    ]
    schema = "page_id bigint, url string, fetched_at timestamp_ntz"
    return create_local_df(spark, timestamped_rows, schema).withColumn(
        "pattern", F.lit("mine")
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.example.", "block", None, None),
        ("a.example", "remove", 3, None),
        ("https://a.example/", "allow", 5, None),
        ("a.example", "block", 5, 7),
        ("a.example", "block", 5, 7),
        ("a.example", "block", 9, 8),
        ("b.example/x/", "allow", 2, None),
        (None, "block", 1, None),
        ("c.example", None, 1, None),
    ]
    intervals_df = build_validity_intervals(create_entries_df(spark, entries)).drop(
        "interval_id"
    )
    expected = [
        ("a.example", "block", None, day(3)),
        ("a.example", "block", day(5), day(7)),
    ]
    assert to_multiset(intervals_df) == Counter(
        [*expected, ("b.example/x", "allow", day(2), None)]
    )


def test_matches_hosts_and_paths_within_interval_boundaries(spark):
    entries = [
        ("bad.example", "block", 2, 6),
        ("bad.example/ok", "allow", 3, None),
        ("2.1", "block", None, None),
    ]
    cases = [
        ("http://bad.example", 1, False),
        ("http://bad.example", 2, True),
        ("http://bad.example", 6, False),
        (" HTTPS://me:pw@WWW.Bad.Example.:8080/a?b#c", 4, True),
        ("bad.example/ok/page", 2, True),
        ("//m.bad.example/ok/page", 3, False),
        ("http://bad.example/okay", 3, True),
        ("http://notbad.example/bad.example?bad.example", 3, False),
        ("http://bad.example@good.example/", 3, False),
        ("http://192.0.2.1/", 3, False),
        ("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 3, True),
        ("http://bad.example", None, False),
        ("", 3, False),
        (None, 3, False),
    ]
    captures = [
        (page_id, url, fetch_day) for page_id, (url, fetch_day, _) in enumerate(cases)
    ] + [(None, "bad.example", 3)] * 2
    flagged_df = flag_blocked_captures(
        create_captures_df(spark, captures), create_entries_df(spark, entries)
    )
    expected = [(page_id, blocked) for page_id, (*_, blocked) in enumerate(cases)] + [
        (None, True)
    ] * 2
    assert to_multiset(flagged_df, "page_id", "blocked") == Counter(expected)


def test_handles_query_strings_dot_segments_and_percent_encoding(spark):
    blocked_patterns = [
        "https://video.example/?v=bad",
        "spam.example",
        "bad.example",
        "a.example/x/../admin",
        "a.example/b%2fc",
    ]
    entries = [(pattern, "block", None, None) for pattern in blocked_patterns]
    entries += [
        ("spam.example/?p=1", "allow", 1, 8),
        ("bad.example/ok", "allow", None, None),
    ]
    cases = [
        ("video.example?v=b%61d&t=3#end", 3, True),
        ("video.example/?v=badger", 3, False),
        ("video.example/other?v=bad", 3, False),
        ("docs.video.example/help", 3, False),
        ("spam.example/?p=1", 3, False),
        ("spam.example/?p=2", 3, True),
        ("spam.example/?p=1", 9, True),
        ("bad.example/ok/../x", 3, True),
        ("bad.example/ok/%2E%2e/x", 3, True),
        ("bad.example/../../x/.././ok?q=/../..", 3, False),
        ("a.example/%61dmin/%zz%", 3, True),
        ("a.example/%2561dmin", 3, False),
        ("a.example/b%2Fc", 3, True),
        ("a.example/b/c", 3, False),
    ]
    captures_df = create_captures_df(
        spark, [(fetch_day, url, fetch_day) for url, fetch_day, _ in cases]
    )
    flagged_df = flag_blocked_captures(captures_df, create_entries_df(spark, entries))
    assert to_multiset(flagged_df, "url", "page_id", "blocked") == Counter(cases)


def test_frequently_updated_list_matches_reference_replay(spark, any_size):
    rng = random.Random(0)
    patterns = ["example", "a.example", "a.example/p", "m.a.example", "b.example"]
    entries = [
        (
            pattern,
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + rng.randint(0, 6)]),
        )
        for pattern in patterns
        for start in rng.sample(range(100), 20)
    ]
    patterns_by_url = {
        "m.a.example/p/q": patterns[:4],
        "a.example/p": patterns[:3],
        "b.example": ["example", "b.example"],
    }
    captures = [
        (page_id, rng.choice(list(patterns_by_url)), rng.randrange(-5, 110))
        for page_id in range(900)
    ]

    def find_active_entry(url: str, fetch_day: int) -> tuple:
        for pattern in reversed(patterns_by_url[url]):
            history = [
                entry
                for entry in entries
                if entry[0] == pattern and entry[2] <= fetch_day
            ]
            _, action, start, end = max(
                history,
                key=lambda entry: entry[2],
                default=(None, "remove", None, None),
            )
            if action != "remove" and (end is None or fetch_day < end):
                return pattern, action, day(start)
        return None, None, None

    flagged_df = flag_blocked_captures(
        create_captures_df(spark, captures), create_entries_df(spark, entries)
    )
    expected = Counter(
        (page_id, *find_active_entry(url, fetch_day))
        for page_id, url, fetch_day in captures
    )
    assert (
        to_multiset(flagged_df, "page_id", "pattern", "action", "valid_from")
        == expected
    )


def test_handles_empty_entries_and_empty_captures(spark):
    captures_df = create_captures_df(spark, [(1, "a.example", 1)])
    entries_df = create_entries_df(spark, [("a.example", "block", 0, None)])
    assert to_multiset(
        flag_blocked_captures(captures_df, entries_df.limit(0).drop("expires_at")),
        "blocked",
    ) == Counter([(False,)])
    assert flag_blocked_captures(captures_df.limit(0), entries_df).count() == 0
