"""Read WARC files (ISO 28500) and resolve revisit records to their original payloads."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.archives.files import (
    CONTENT_FIELDS,
    parse_content,
    read_up_to,
    read_archive_records,
)
from segmentry.llm.common.steps import checkpoint_and_count
from segmentry.operators.common.joins import lookup_join

# WARC header fields that are exposed as columns.
_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-date": "fetched_at",
    "warc-target-uri": "url",
    "warc-ip-address": "ip_address",
    "warc-refers-to": "refers_to",
    "warc-truncated": "truncated",
    "content-type": "content_type",
}
_RECORD_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _HEADER_TO_COLUMN.values()),
        CONTENT_FIELDS,
        "is_intact boolean",
    ]
)
_NAMED_FIELD = re.compile(r"^([^\s:]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)


def read_warc(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read plain or compressed WARC files under ``path`` into one row per record. Malformed framing fails the job.

    Columns: ``file``, ``record_id``, ``record_type``, ``fetched_at`` (UTC), ``url``, ``ip_address``, ``refers_to``,
    ``truncated`` and ``content_type``; the stored ``http_headers``, ``payload`` (null unless ``payloads``),
    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex); and ``is_intact``, whether the block matches the record's
    declared SHA-1 digest, or null if none is declared. A revisit stores no payload; see :func:`resolve_revisits`.
    """
    records = read_archive_records(
        spark, path, _parse_records, _RECORD_SCHEMA, payloads
    )
    return records.withColumn(
        "fetched_at", F.col("fetched_at").try_cast("timestamp_ntz")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit from :func:`read_warc` with the payload, size and digest of the record it references.

    That record's URL, fetch time and HTTP headers are added as ``original``. If it is missing, all of these are null.
    """
    records, _ = checkpoint_and_count(records)
    payload_cols = ("payload", "payload_bytes", "payload_digest")
    is_revisit = F.expr("record_type <=> 'revisit'")
    referenced_ids = (
        records.filter(is_revisit).selectExpr("refers_to AS record_id").distinct()
    )
    originals = records.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    original_metadata = F.struct("url", "fetched_at", "http_headers").alias("original")
    payload_lookup = originals.select(
        F.col("record_id").alias("refers_to"), *payload_cols, original_metadata
    )
    revisits = lookup_join(
        records.filter(is_revisit).drop(*payload_cols),
        payload_lookup,
        ["refers_to"],
        "left",
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    for line in filter(bytes.strip, stream):
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines).decode(errors="replace")
        fields = {
            name.lower(): " ".join(value.split())
            for name, value in _NAMED_FIELD.findall(header)
        }
        if (
            not header.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"No WARC record begins at {header[:200]!r}.")
        block = read_up_to(stream, int(fields["content-length"]))
        yield {
            **{column: fields.get(name) for name, column in _HEADER_TO_COLUMN.items()},
            **parse_content(
                block, fields.get("content-type", "").startswith("application/http")
            ),
            "is_intact": _verify_digest(block, fields.get("warc-block-digest", "")),
        }


def _verify_digest(block: bytes, expected_digest: str) -> bool | None:
    algorithm, _, value = expected_digest.upper().partition(":")
    digest = hashlib.sha1(block).digest()
    return (
        value.encode() in (base64.b32encode(digest), base64.b16encode(digest))
        if algorithm == "SHA1"
        else None
    )
