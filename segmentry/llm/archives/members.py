"""Per-record compression. An archive concatenates independent *members*, so a reader can start at any of them."""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable
from functools import partial
from typing import BinaryIO, NamedTuple

import zstandard

DECOMPRESSION_ERRORS = (EOFError, zlib.error, zstandard.ZstdError)
_GZIP_WBITS = 31
# The decompressor copies any bytes after a member's end in the chunk, so keep chunks close to the member size.
_CHUNK_BYTES = 8192


class Codec(NamedTuple):
    """A format's file suffix, magic bytes, (de)compressor factories, and empty padding member ending in a zero byte."""

    suffix: str
    magic: bytes
    compressor: Callable[[], Callable[[bytes], bytes]]
    decompressors: Callable[[], Callable]
    filler: bytes


# Every tool supports gzip. Zstandard compresses as well in a fifth of the time; its filler is a skippable frame.
GZIP = Codec(
    ".gz",
    b"\x1f\x8b",
    lambda: partial(zlib.compress, wbits=_GZIP_WBITS),
    lambda: partial(zlib.decompressobj, _GZIP_WBITS),
    zlib.compress(b"", wbits=_GZIP_WBITS),
)
ZSTANDARD = Codec(
    ".zst",
    zstandard.FRAME_HEADER,
    lambda: zstandard.ZstdCompressor(write_checksum=True).compress,
    lambda: partial(
        zstandard.ZstdDecompressor().decompressobj, write_size=4 * _CHUNK_BYTES
    ),
    b"\x50\x2a\x4d\x18\x00\x00\x00\x00",
)


def open_decompressed(content: memoryview) -> BinaryIO:
    """Open a stream of a file's decompressed bytes, detecting the codec, if any, from its magic bytes."""
    for codec in (GZIP, ZSTANDARD):
        if bytes(content[: len(codec.magic)]) == codec.magic:
            return io.BufferedReader(_MultiMemberReader(content, codec))
    return io.BytesIO(content)


class _MultiMemberReader(io.RawIOBase):
    """Decompressing reader for concatenated members. The ``gzip`` module is three times slower on many small ones."""

    def __init__(self, content: memoryview, codec: Codec) -> None:
        self._packed = content
        self._unpacked = io.BytesIO()
        self._member = None
        self._new_member = codec.decompressors()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._unpacked.readinto(buffer)) and (
            self._packed or self._member
        ):
            if not self._packed:
                raise EOFError("The last member is cut short.")
            decompressor = self._member or self._new_member()
            chunk = self._packed[:_CHUNK_BYTES]
            self._unpacked = io.BytesIO(decompressor.decompress(chunk))
            self._packed = self._packed[len(chunk) - len(decompressor.unused_data) :]
            self._member = None if decompressor.eof else decompressor
        return bytes_read
