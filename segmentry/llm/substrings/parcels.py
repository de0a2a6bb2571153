"""Shuffle serialization for windows: one compressed message (``parcel``) per block of windows and destination address.

This takes a third of the bytes of one row per window, but only while messages are large. The bucket count grows with
the corpus while the block size is fixed. Beyond a few thousand buckets, a message is therefore addressed to a range of
buckets and repacked with the other messages for that range after an extra shuffle. Two hops reach 16 million buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.recfunctions import require_fields

from segmentry.llm.common.arrays import run_bounds

WINDOW_DTYPE = np.dtype(
    [("name", "u8"), ("doc_id", "i8"), ("start", "i4"), ("state", "u1")]
)
MESSAGE_SCHEMA = "address int, parcel binary"
_ROUTED_WINDOW_DTYPE = np.dtype([*WINDOW_DTYPE.descr, ("bucket", "u4")])


@dataclass(frozen=True)
class ShuffleRouting:
    """Multi-hop routing to ``buckets`` buckets that splits each block into at most ``fan_out`` messages."""

    buckets: int
    fan_out: int

    @property
    def widths(self) -> list[int]:
        """The number of buckets per address at each hop. At the last hop, each address is a single bucket."""
        num_hops = next(hops for hops in count(1) if self.fan_out**hops >= self.buckets)
        hop_fan_out = min(self.fan_out, math.ceil(self.buckets ** (1 / num_hops)))
        return [hop_fan_out**hops_left for hops_left in reversed(range(num_hops))]

    def send(self, windows: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """Serialize windows for the first hop. Windows with equal ``hashes`` are routed to the same bucket."""
        buckets = (hashes % np.uint64(self.buckets)).astype(
            np.min_scalar_type(self.buckets)
        )
        return _serialize_windows(windows, buckets, self.widths[0])


def forward_messages(messages: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Repack in-transit messages for the next hop, where each address covers ``width`` buckets."""
    windows = deserialize_windows([messages], _ROUTED_WINDOW_DTYPE)
    return _serialize_windows(windows, windows["bucket"], width)


def deserialize_windows(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype = WINDOW_DTYPE
) -> np.ndarray:
    """Decode messages into a single array of windows. Requires at least one message."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = []
    for batch in batches:
        for payload in batch["parcel"].to_pylist():
            byte_planes = np.frombuffer(decompress(payload), np.uint8).reshape(
                dtype.itemsize, -1
            )
            chunks.append(byte_planes.T.flatten())
            doc_ids = chunks[-1].view(dtype)["doc_id"]
            doc_ids[:] = np.bitwise_xor.accumulate(doc_ids)
    return np.concatenate(chunks).view(dtype)


def _serialize_windows(
    windows: np.ndarray, buckets: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build one compressed message per address. XOR delta-encoded ids and byte-transposed records create zero runs."""
    if width > 1:
        windows = require_fields(windows, _ROUTED_WINDOW_DTYPE)
        windows["bucket"] = buckets
    elif windows.dtype != WINDOW_DTYPE:
        windows = require_fields(windows, WINDOW_DTYPE)
    addresses = buckets // width
    order = np.argsort(addresses, kind="stable")
    windows = windows.take(order)
    addresses = addresses[order]
    bounds = run_bounds(addresses)
    previous_ids = np.roll(windows["doc_id"], 1)
    previous_ids[bounds[:-1]] = 0
    windows["doc_id"] ^= previous_ids
    records = windows.view(np.uint8).reshape(-1, windows.itemsize)
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(records[start:end].T.flatten())
        for start, end in zip(bounds[:-1], bounds[1:], strict=True)
    ]
    return pa.record_batch(
        {
            "address": addresses[bounds[:-1]].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )
