"""Point-in-time URL filtering: check each capture against the blocklist as of its fetch time.

Timestamped list entries are converted to validity intervals. The as-of join sorts interval endpoints and captures
together by pattern and time, and a prefix sum propagates the open interval to each capture. The sort is range
partitioned, so neither a host with most of the captures nor a pattern with a long history lands in a single task, and
a capture is never joined to more than one interval per pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.common.steps import select_typed_columns
from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.ordering import (
    balanced_sort,
    with_row_number,
    with_prefix_sums,
)
from segmentry.operators.common.sizing import materialize

# In ascending order of precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
# Optional scheme and userinfo, host (group 1), optional port, path (group 2) and query (group 3).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?+(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(?=[/?#]|\s*$)"
    r"([^?#\s]*)\??([^#\s]*)"
)
# Percent-encoded unreserved characters (letters, digits and -._~), equivalent to their decoded form (RFC 3986).
_UNRESERVED_ESCAPE = r"(?i)\A%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"
_OPENS, _CLOSES, _ASKS = 1, 0, 2


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries to validity intervals.

    ``entries`` has ``pattern`` (a domain with an optional path and query), ``action`` (one of ``ACTIONS``),
    ``effective_at`` and, optionally, ``expires_at``. An entry is valid from ``effective_at`` until it expires or the
    next entry for its pattern takes effect. ``remove`` only closes the previous entry.

    Returns ``interval_id``, the normalised ``pattern``, ``action``, ``valid_from`` (inclusive; null if unbounded) and
    ``valid_to`` (exclusive; null if still active). Entries without a host or a known action are ignored. A null
    ``effective_at`` means no lower bound. On equal timestamps, ``block`` overrides ``allow``, then later expiry wins.
    """
    if "expires_at" not in entries.columns:
        entries = entries.withColumn("expires_at", F.lit(None))
    typed = select_typed_columns(
        entries,
        "The list",
        pattern="string",
        action="string",
        effective_at="timestamp_ntz",
        expires_at="timestamp_ntz",
    )
    host = _extract_host(F.col("pattern"))
    segments = _extract_url_segments(F.col("pattern"))
    valid_entries = typed.filter((host != "") & F.col("action").isin(*ACTIONS))
    priority = F.struct(
        F.array_position(F.lit(list(ACTIONS)), F.col("action")),
        F.isnull("expires_at"),
        "expires_at",
    )
    changes = valid_entries.groupBy(
        F.concat_ws("", host, segments).alias("pattern"), "effective_at"
    ).agg(F.max_by(F.struct("action", "expires_at"), priority).alias("entry"))
    numbered = with_row_number(
        balanced_sort(changes, [F.col("pattern"), F.col("effective_at")]), "interval_id"
    )
    next_entries = numbered.selectExpr(
        "interval_id - 1 AS interval_id", "pattern", "effective_at AS replaced_at"
    )
    intervals = numbered.join(next_entries, ["interval_id", "pattern"], "left").select(
        "interval_id",
        "pattern",
        "entry.action",
        F.col("effective_at").alias("valid_from"),
        F.least("replaced_at", "entry.expires_at").alias("valid_to"),
    )
    return intervals.filter(
        "action <> 'remove' AND coalesce(valid_from < valid_to, true)"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag each capture (``page_id``, ``url``, ``fetched_at``) that the list blocked at its fetch time.

    A domain matches its subdomains, and a path matches everything below it. An entry with a query matches only its
    exact path, with a query that starts with the same parameters. Hosts are case-insensitive, dot segments and
    percent-encoding are normalised, and scheme, userinfo, port and fragment are ignored. The most specific active entry
    (longest host, then longest path and query) wins, so an ``allow`` entry can exempt part of a blocked domain. See
    :func:`build_validity_intervals` for the entry schema.

    Returns one row per capture, including duplicates, with its three columns, ``blocked``, and the winning entry's
    ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (null if nothing matches). Captures without a host or a
    fetch time never match. Ids are passed through and may be null. An empty list blocks nothing, and other columns are
    ignored. The number of candidate patterns per URL is bounded by the depth of the list's entries, not by URL length.
    """
    intervals = materialize(build_validity_intervals(entries))
    typed = select_typed_columns(
        captures,
        "The captures",
        page_id="bigint",
        url="string",
        fetched_at="timestamp_ntz",
    )
    deduplicated = typed.groupBy(*typed.columns).agg(F.count("*").alias("rows"))
    derived_columns = {
        "capture": F.monotonically_increasing_id(),
        "host": _extract_host(F.col("url")),
        "steps": _extract_url_segments(F.col("url")),
    }
    parsed = materialize(deduplicated.withColumns(derived_columns))

    candidates = parsed.filter("fetched_at IS NOT NULL").select(
        "capture",
        "fetched_at",
        F.posexplode(_covering_patterns(intervals)).alias("detail", "pattern"),
    )
    matches = lookup_join(
        candidates, intervals.select("pattern").distinct(), ["pattern"]
    )
    best_matches = (
        _as_of_join(matches, intervals)
        .groupBy("capture")
        .agg(F.max_by("interval_id", "detail").alias("interval_id"))
    )
    annotated = parsed.join(
        lookup_join(materialize(best_matches), intervals, ["interval_id"]),
        "capture",
        "left",
    )
    return annotated.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        *typed.columns,
        F.expr("action <=> 'block'").alias("blocked"),
        "pattern",
        "action",
        "valid_from",
        "valid_to",
    )


def _extract_host(url: Column) -> Column:
    return F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))


def _extract_url_segments(url: Column) -> Column:
    """Return the normalised path segments and query parameters, each prefixed with its separator."""

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        child = F.array_append(path, F.concat(F.lit("/"), segment))
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), path)
            .otherwise(child)
        )

    def prefix_parameter(parameter: Column, index: Column) -> Column:
        return F.concat(F.when(index == 0, "?").otherwise("&"), parameter)

    path, query = (
        _normalise_escapes(F.regexp_extract(url, _URL_PATTERN, group))
        for group in (2, 3)
    )
    segments = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"), resolve_segment
    )
    return F.concat(
        segments, F.transform(F.array_remove(F.split(query, "&"), ""), prefix_parameter)
    )


def _normalise_escapes(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalise_chunk(chunk: Column) -> Column:
        hex_digits = chunk.substr(2, 2)
        rest = F.substr(chunk, F.lit(4))
        return (
            F.when(
                chunk.rlike(_UNRESERVED_ESCAPE),
                F.concat(F.unhex(hex_digits).cast("string"), rest),
            )
            .when(
                chunk.rlike(r"\A%\p{XDigit}{2}"),
                F.concat(F.lit("%"), F.upper(hex_digits), rest),
            )
            .otherwise(chunk)
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalise_chunk), "")


def _covering_patterns(intervals: DataFrame) -> Column:
    """Return the patterns matching ``host`` and ``steps``, least specific first, up to the list's maximum depth."""
    num_labels = F.size(F.split(F.regexp_extract("pattern", "^[^/?]*", 0), r"\."))
    num_segments = F.regexp_count("pattern", F.lit("[/?&]"))
    max_labels, max_segments = intervals.agg(
        F.max(num_labels), F.max(num_segments)
    ).first()
    host = F.col("host")
    labels = F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        F.split(host, r"\.")
    )
    label_counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels or 1)))
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size("steps"), F.lit(max_segments or 0))
    )
    domains = F.transform(
        label_counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
    )

    def expand_prefixes(domain: Column) -> Column:
        return F.transform(
            segment_counts,
            lambda count: F.concat_ws("", domain, F.slice("steps", 1, count)),
        )

    return F.when(host != "", F.flatten(F.transform(domains, expand_prefixes)))


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the ``candidates`` whose pattern had an active entry at ``fetched_at``, with its ``interval_id``.

    Each interval adds its id when it opens and subtracts it when it closes. A pattern's intervals never overlap and
    all eventually close, so the prefix sum at any row is the id of the open interval, or 0 if there is none.
    """
    boundary_events = intervals.selectExpr(
        "pattern",
        f"stack(2, false, valid_from, {_OPENS}, interval_id, valid_to IS NULL, valid_to, {_CLOSES}, -interval_id)"
        " AS (never, moment, kind, change)",
    )
    lookup_events = candidates.selectExpr(
        "pattern",
        "false AS never",
        "fetched_at AS moment",
        f"{_ASKS} AS kind",
        "0L AS change",
        "capture",
        "detail",
    )
    timeline = materialize(
        lookup_events.unionByName(boundary_events, allowMissingColumns=True)
    )
    cumulative = with_prefix_sums(
        timeline,
        ["pattern", "never", "moment", "kind", "capture"],
        {"interval_id": "change"},
    )
    return cumulative.filter(f"kind = {_ASKS} AND interval_id > 0")
