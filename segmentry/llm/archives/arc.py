"""Reader for ARC file versions 1 and 2 (Burner and Kahle, 1996).

A record consists of a header line, a block of the declared length, and a line feed. The first record, ``filedesc:``,
specifies the version, which determines the fields of all subsequent header lines.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote_from_bytes

from pyspark.sql import DataFrame, SparkSession

from segmentry.llm.archives.files import (
    CONTENT_FIELDS,
    parse_content,
    read_up_to,
    read_archive_records,
)
from segmentry.llm.archives.members import DECOMPRESSION_ERRORS
from segmentry.llm.common.batches import BLOCK_BYTES

FILEDESC_SCHEME = "filedesc:"
TRUNCATED = "truncated"
UNREADABLE = "no header line"
CORRUPT = "corrupt compression"

# Header patterns for both versions. Old crawlers left spaces in URLs and content types, and truncated or padded dates.
_HEADER_PREFIX = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip_address>\S+) (?P<date>[0-9]{8,17}) (?P<content_type>.{0,255}?)"
_VERSION_2_FIELDS = (
    rb" (?P<status>[0-9]{1,9}|-) (?P<checksum>\S+) (?P<location>\S+) (?:[0-9]+|-) \S+"
)
_LENGTH_FIELD = rb" (?P<length>[0-9]{1,18})\r?\n"
_HEADER_PATTERNS = {
    2: re.compile(_HEADER_PREFIX + _VERSION_2_FIELDS + _LENGTH_FIELD),
    1: re.compile(_HEADER_PREFIX + _LENGTH_FIELD),
}
_RECORD_SCHEMA = (
    "offset bigint, version int, url string, ip_address string, fetched_at timestamp_ntz, content_type string, "
    f"status int, checksum string, location string, {CONTENT_FIELDS}, problem string"
)


def read_arc(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read plain or compressed ARC files under ``path`` into one row per record, including ``filedesc:`` records.

    Columns: ``file`` and ``offset`` (uncompressed); ``version``; the header line's ``url``, ``ip_address``,
    ``content_type``, ``fetched_at`` and, in version 2, ``status``, ``checksum`` and ``location``; ``http_headers``,
    ``payload`` (null unless ``payloads``), ``payload_bytes``, ``payload_digest`` (SHA-1 in hex); and ``problem``.

    A dash is read as null, and header bytes outside printable ASCII are percent-encoded. An invalid date falls back
    to the file's date. Archives may be concatenated, and one without a ``filedesc:`` record is treated as version 1.
    Malformed input never fails the job: bytes found in place of a header become an ``UNREADABLE`` row up to the next
    header, a record cut off by end of file is ``TRUNCATED``, and a ``CORRUPT`` row marks where decompression failed.
    """
    return read_archive_records(spark, path, arc_records, _RECORD_SCHEMA, payloads)


def arc_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the :func:`read_arc` rows for one file, omitting missing fields. Runs on executors."""
    try:
        yield from _parse_records(stream)
    except DECOMPRESSION_ERRORS:
        yield {"problem": CORRUPT, **parse_content(b"", False)}


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    metadata = {"version": 1}
    offset = 0
    unparsed = bytearray()
    while True:
        line = stream.readline(BLOCK_BYTES)
        is_filedesc = line.startswith(FILEDESC_SCHEME.encode())
        patterns = (
            _HEADER_PATTERNS.values()
            if is_filedesc
            else [_HEADER_PATTERNS[metadata["version"]]]
        )
        header = next(
            filter(None, (pattern.fullmatch(line) for pattern in patterns)), None
        )
        if unparsed and (header or not line or len(unparsed) >= BLOCK_BYTES):
            yield {
                **metadata,
                "offset": offset - len(unparsed),
                "problem": UNREADABLE,
                **parse_content(bytes(unparsed), False),
            }
            unparsed.clear()
        if not line:
            return
        if header:
            fields = {
                name: _escape_field(value) for name, value in header.groupdict().items()
            }
            fields["status"] = fields.get("status") and int(fields["status"])
            fields["fetched_at"] = _parse_timestamp(fields.pop("date")) or metadata.get(
                "fetched_at"
            )
            block = read_up_to(stream, length := int(fields.pop("length")))
            if is_filedesc:
                metadata = {
                    "version": 2 if block.startswith(b"2 ") else 1,
                    "fetched_at": fields["fetched_at"],
                }
            problem = TRUNCATED if len(block) < length else None
            yield {
                **metadata,
                **fields,
                "offset": offset,
                "problem": problem,
                **parse_content(block, not is_filedesc),
            }
            offset += len(block)
        elif unparsed or line.strip():
            unparsed += line
        offset += len(line)


def _parse_timestamp(digits: str) -> datetime | None:
    try:
        return datetime(
            int(digits[:4]),
            *(int(digits[start : start + 2] or 0) for start in range(4, 14, 2)),
        )
    except ValueError:
        return None


def _escape_field(field: bytes) -> str | None:
    return (
        None
        if field in (b"", b"-")
        else quote_from_bytes(field, string.punctuation + " ")
    )
