"""Convert ARC files to WARC 1.1, deduplicating payloads.

The first pass reads only digests and finds duplicates across all files. It pre-aggregates before the shuffle and salts
hot digests in the join, so a payload that dominates a crawl does not skew any task. The second pass rewrites each
file, joined with the list of its own duplicates. Decompressed payloads never leave the task that decompresses them.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.archives.arc import FILEDESC_SCHEME, TRUNCATED, arc_records, read_arc
from segmentry.llm.archives.files import (
    load_archive_files,
    streams,
    write_archive_files,
)
from segmentry.llm.archives.members import ZSTANDARD, Codec
from segmentry.llm.common.steps import checkpoint_and_count
from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.sizing import as_lookup
from segmentry.sources.folders import job_folder
from segmentry.sources.publishing import publishing

# The standard WARC profile for revisits identified by payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EPOCH = datetime(1970, 1, 1)


def convert_to_warc(
    spark: SparkSession,
    arc_path: str,
    output_dir: str | None = None,
    *,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    codec: Codec = ZSTANDARD,
) -> str:
    """Publish a WARC record for every row of :func:`read_arc`, and return the directory of compressed files.

    A ``filedesc:`` record becomes ``warcinfo``, an HTTP capture ``response``, any other capture ``resource``, and
    malformed bytes ``metadata``. Among complete HTTP captures that share a payload of at least ``min_revisit_bytes``,
    one stays a response and the rest become ``revisit`` records with their own HTTP headers. The response is chosen
    by highest ``precedence`` (an expression over those rows), then earliest fetch time, then greatest file and offset.

    Record ids are name-based UUIDs of file and offset, so they are stable across reruns and task retries. A record
    without a valid date gets the Unix epoch. Empty payloads and identical records get no special handling, and empty
    input yields no records. Payloads of any size are converted in full, with a few copies in memory during conversion.
    """
    captures = read_arc(spark, arc_path, payloads=False).filter(
        F.col("payload_bytes") >= min_revisit_bytes
    )
    complete_responses = captures.filter("http_headers IS NOT NULL AND problem IS NULL")
    revisits = _find_revisits(
        complete_responses, F.lit(0) if precedence is None else precedence
    )
    revisits_by_file = revisits.groupBy("file").agg(
        F.collect_list(F.struct("offset", "original")).alias("revisits")
    )
    files = load_archive_files(spark, arc_path).join(
        as_lookup(revisits_by_file), "file", "left"
    )
    with publishing(spark, job_folder(spark, output_dir, "archives")) as run_dir:
        write_archive_files(files, _convert_files, f"{run_dir}/warc", ".warc", codec)
    return f"{run_dir}/warc"


def _find_revisits(captures: DataFrame, precedence: Column) -> DataFrame:
    """Return the ``file`` and ``offset`` of each duplicate capture, with the ``original`` that it duplicates."""
    negated_fetch_time = F.timestamp_diff(
        "SECOND", "fetched_at", F.lit(str(_EPOCH)).cast("timestamp_ntz")
    )
    sort_key = F.struct(
        precedence,
        negated_fetch_time,
        F.struct("file", "offset", "url", "fetched_at").alias("capture"),
    )
    index, _ = checkpoint_and_count(
        captures.select("payload_digest", sort_key.alias("standing"))
    )
    original = F.max("standing")["capture"].alias("original")
    duplicates = (
        index.groupBy("payload_digest")
        .agg(original, F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    joined = lookup_join(
        index.select("payload_digest", "standing.capture"),
        duplicates,
        ["payload_digest"],
    )
    return joined.filter("capture <> original").select(
        "capture.file", "capture.offset", "original"
    )


def _convert_files(files: pa.RecordBatch) -> Iterator[bytes]:
    for (file, stream), revisits in zip(streams(files), files["revisits"], strict=True):
        originals = {
            revisit["offset"]: revisit["original"] for revisit in revisits.as_py() or ()
        }
        for capture in arc_records(stream):
            yield _build_warc_record(
                capture | {"file": file}, originals.get(capture.get("offset"))
            )


def _build_warc_record(capture: Mapping, original: Mapping | None) -> bytes:
    url = capture.get("url")
    http_headers = capture["http_headers"]
    problem = capture["problem"]
    block = (http_headers or b"") + capture["payload"]
    content_type = capture.get("content_type") or ""
    fields = {
        "WARC-Type": "warcinfo" if url else "metadata",
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": _warc_date(capture),
        "WARC-Truncated": "unspecified" if problem == TRUNCATED else None,
        "Content-Type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
        "ARC-Checksum": capture.get("checksum"),
        "ARC-Location": capture.get("location"),
        "ARC-Problem": problem and f"{problem} in {capture['file']}",
    }
    if url and not url.startswith(FILEDESC_SCHEME):
        fields |= {
            "WARC-Type": "resource",
            "WARC-Target-URI": _target_uri(capture),
            "WARC-IP-Address": (
                None if capture["ip_address"] == "0.0.0.0" else capture["ip_address"]
            ),
            "WARC-Payload-Digest": _format_digest(
                bytes.fromhex(capture["payload_digest"])
            ),
        }
    if http_headers:
        fields |= {
            "WARC-Type": "response",
            "Content-Type": "application/http; msgtype=response",
        }
    if original:
        block = http_headers
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Truncated": "length",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": _warc_date(original),
        }
    fields |= {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _record_id(capture: Mapping) -> str:
    name = f"{capture['file']}#{capture.get('offset', 'end')}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _warc_date(capture: Mapping) -> str:
    return f"{(capture.get('fetched_at') or _EPOCH).isoformat()}Z"


def _target_uri(capture: Mapping) -> str:
    return capture["url"].replace(" ", "%20")


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"
