"""Case-insensitive regex search over learner id, name or email.

All searches use the same dialect and case folding: Perl-style with Unicode classes, as implemented by the ``regex``
package. No pattern can hang a job. Simple patterns run in the JVM and other regular patterns on Arrow's RE2 engine,
both in linear time. Only patterns that require backtracking use the backtracking engine, with a CPU time limit.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from itertools import starmap
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.operators.common.sizing import collect_bounded, materialize
from segmentry.operators.patterns import (
    normalize_pattern,
    normalize_text,
    to_re2_pattern,
    to_jvm_pattern,
)

log = logging.getLogger(__name__)

SEARCH_FIELDS = {"UserID": "user_id", "Name": "user_name", "Email": "email"}

# Backtracking timeout per batch of values: about 100 times the run time of a typical pattern.
_SECONDS_PER_BATCH, _SECONDS_PER_BYTE = 2.0, 2e-5
_BACKTRACKING_TIMEOUT_MESSAGE = (
    "It backtracks too much. Write it without references to groups or looking around."
)


class _Search(NamedTuple):
    field: str
    pattern: str
    jvm_pattern: str | None
    automaton_pattern: str | None

    @classmethod
    def checked(
        cls, search_by: str, text: str | None, literal: bool = False
    ) -> _Search:
        """Build a search, raising ``InvalidOptionError`` for an unknown field or an invalid pattern."""
        if search_by not in SEARCH_FIELDS:
            raise InvalidOptionError(
                f"Search by one of {', '.join(SEARCH_FIELDS)}, not by {search_by!r}."
            )
        pattern = (
            normalize_pattern(regex.escape(text) if literal else text)
            if text
            else "(?!)"
        )
        try:
            regex.compile(pattern, regex.IGNORECASE)
        except (regex.error, OverflowError, RecursionError, ValueError) as exc:
            hint = "Use a literal search for plain text."
            raise InvalidOptionError(
                f"{text!r} is not a regular expression. {hint}"
            ) from exc
        jvm_pattern = to_jvm_pattern(pattern)
        return cls(
            SEARCH_FIELDS[search_by],
            pattern,
            jvm_pattern,
            None if jvm_pattern else to_re2_pattern(pattern),
        )

    @property
    def backtracks(self) -> bool:
        """Whether the search needs the backtracking engine and can therefore time out."""
        return not (self.jvm_pattern or self.automaton_pattern)


def matches(search_by: str, text: str | None, *, literal: bool = False) -> Column:
    """Return a predicate that is true if the field contains the regex or the ``literal`` text.

    Empty text matches no rows. A pattern that times out fails the query.
    """
    is_match = _match_condition(_Search.checked(search_by, text, literal))
    return F.coalesce(
        is_match,
        F.raise_error(
            F.lit(
                f"The search for {text!r} was given up. {_BACKTRACKING_TIMEOUT_MESSAGE}"
            )
        ),
    )


def run_searches(searches: DataFrame, learners: DataFrame) -> DataFrame:
    """Run the saved searches and return one row per ``search_id`` and matching learner.

    Searches are inlined as literals in a single scan, which compiles each pattern once and avoids a cross join. A
    search that is invalid, or times out on any row, is logged and returns no rows rather than partial results.
    """
    valid_searches = {}
    for search in collect_bounded(searches, "saved searches"):
        try:
            valid_searches[search.search_id] = _Search.checked(
                search.search_by, search.search_text
            )
        except InvalidOptionError as exc:
            log.warning("Saved search %d finds nothing: %s", search.search_id, exc)

    def build_hit(search_id: int, search: _Search) -> Column:
        is_match = _match_condition(search)
        timed_out = is_match.isNull() if search.backtracks else F.lit(False)
        return F.when(
            timed_out | is_match,
            F.struct(F.lit(search_id).alias("search_id"), timed_out.alias("lost")),
        )

    hits = F.array(*starmap(build_hit, valid_searches.items()))
    results = learners.select(
        F.inline(
            F.array_compact(hits.cast("array<struct<search_id long, lost boolean>>"))
        ),
        "*",
    )
    if any(search.backtracks for search in valid_searches.values()):
        results = materialize(results)
        for (search_id,) in (
            results.filter("lost").select("search_id").distinct().collect()
        ):
            log.warning(
                "Saved search %d finds nothing: %s",
                search_id,
                _BACKTRACKING_TIMEOUT_MESSAGE,
            )
            results = results.filter(F.col("search_id") != search_id)
    return results.drop("lost")


def _match_condition(search: _Search) -> Column:
    """Build the match predicate, which is null on a row that times out. Spark fuses the Python UDFs of a scan."""
    if search.jvm_pattern:
        return F.coalesce(F.col(search.field).rlike(search.jvm_pattern), F.lit(False))
    matcher = (
        _build_backtracking_matcher(search.pattern)
        if search.backtracks
        else _build_re2_matcher(search.automaton_pattern)
    )
    return F.arrow_udf(matcher, "boolean")(search.field)


def _build_re2_matcher(pattern: str) -> Callable[[pa.Array], pa.Array]:
    def match_batch(values: pa.Array) -> pa.Array:
        return pc.match_substring_regex(values, pattern).fill_null(False)

    return match_batch


def _build_backtracking_matcher(pattern: str) -> Callable[[pa.Array], pa.Array]:
    """Build a matcher that returns null for the value that times out and skips the remaining values in the task."""
    compiled, is_aborted = regex.compile(pattern, regex.IGNORECASE), False

    def match_value(value: str | None, deadline: float) -> bool | None:
        nonlocal is_aborted
        if is_aborted or value is None:
            return False
        try:
            return bool(
                compiled.search(
                    normalize_text(value),
                    timeout=max(deadline - time.process_time(), 0),
                )
            )
        except (TimeoutError, MemoryError):
            is_aborted = True
            return None

    def match_batch(values: pa.Array) -> pa.Array:
        deadline = (
            time.process_time() + _SECONDS_PER_BATCH + _SECONDS_PER_BYTE * values.nbytes
        )
        return pa.array(
            [match_value(value, deadline) for value in values.to_pylist()], pa.bool_()
        )

    return match_batch
