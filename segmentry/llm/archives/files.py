"""Read and write archive files as DataFrames. I/O uses Spark's built-in sources, so any file system it supports works.

Records are delimited by their declared lengths, so files are not splittable and each is one unit of work. A task holds
the raw file in memory, which Spark limits to 2 GB, and decompresses it a few megabytes at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmentry.llm.archives.members import Codec, open_decompressed
from segmentry.llm.common.batches import BLOCK_BYTES
from segmentry.session import SMALL_ARROW_BATCH_CONFIG, temporary_defaults
from segmentry.sources import folders

CONTENT_FIELDS = (
    "http_headers binary, payload binary, payload_bytes bigint, payload_digest string"
)
_HTTP_HEADERS = re.compile(rb"HTTP/[0-9].*?(?:\n\r?\n|\Z)", re.DOTALL)
_BYTES_PER_ROW, _BYTES_PER_LINE = 512, 2**16


def load_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Load one row per ``file`` under ``path``, with its raw ``content``."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "path AS file", "content"
    )


def streams(files: pa.RecordBatch) -> Iterator[tuple[str, BinaryIO]]:
    """Yield each file's path and decompressed stream for a batch of :func:`load_archive_files`. Runs on executors."""
    for path, content in zip(files["file"].to_pylist(), files["content"], strict=True):
        yield path, open_decompressed(memoryview(content.as_buffer()))


def read_archive_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    fields_ddl: str,
    payloads: bool,
) -> DataFrame:
    """Apply ``parse`` to each file under ``path``, returning records with ``file`` and the ``fields_ddl`` columns."""
    schema = StructType.fromDDL(f"file string, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file, stream in chain.from_iterable(map(streams, batches)):
            for record in parse(stream):
                rows.append(
                    record
                    | {"file": file, "payload": record["payload"] if payloads else None}
                )
                batch_bytes += _BYTES_PER_ROW + len(record["payload"])
                if batch_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return load_archive_files(spark, path).mapInArrow(parse_partition, schema)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes, or until end of file. Reads in chunks so that a corrupt length cannot over-allocate."""
    chunks = []
    while length and (chunk := stream.read(min(length, BLOCK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def parse_content(block: bytes, may_be_http: bool) -> dict[str, object]:
    """Parse a block into ``CONTENT_FIELDS``. HTTP headers include the trailing blank line, and are None if absent."""
    headers = _HTTP_HEADERS.match(block) if may_be_http else None
    payload = block[headers.end() :] if headers else block
    return {
        "http_headers": headers and headers[0],
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
    }


def write_archive_files(
    df: DataFrame,
    serialize: Callable[[pa.RecordBatch], Iterator[bytes]],
    output_dir: str,
    suffix: str,
    codec: Codec,
) -> None:
    """Serialize ``df`` to a new directory, with one file per task and one compressed member per record.

    Spark's text writer appends a separator to every line. Each line of members is therefore padded to end in a zero
    byte, which is stripped and then restored by the writer as the separator. A gzip member under 16 MiB already ends
    in a zero byte.
    """

    def to_line_batch(members: bytearray) -> pa.RecordBatch:
        return pa.record_batch(
            {"line": [(members + codec.filler if members[-1] else members)[:-1]]}
        )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members = bytearray()
        compress = codec.compressor()
        for record in chain.from_iterable(map(serialize, batches)):
            members += compress(record)
            if len(members) >= _BYTES_PER_LINE:
                yield to_line_batch(members)
                members.clear()
        if members:
            yield to_line_batch(members)

    spark = df.sparkSession
    lines = df.mapInArrow(compress_partition, "line binary").select(
        F.col("line").cast("string")
    )
    with temporary_defaults(spark, SMALL_ARROW_BATCH_CONFIG):
        lines.write.text(output_dir, compression="none", lineSep="\0")
    for name in folders.list_names(spark, output_dir):
        if name.endswith(".txt"):
            folders.rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{suffix}{codec.suffix}",
            )
