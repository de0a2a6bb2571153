"""Hierarchical multi-length sequence packing for a corpus.

A single shuffle hash-partitions the documents into pools by id and text, which also mixes the sources. Each pool is
independently tokenised, packed into tiers and split into training steps. The number of pools depends on the corpus
size, so the result is independent of the cluster, and each pool leaves at most one partially filled sequence. Duplicate
rows, which a data mix adds for extra epochs, go into separate pools.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError, MissingInputError
from segmentry.llm.common.arrays import to_binary_array, counts_to_bounds, run_bounds
from segmentry.llm.common.batches import release_memory
from segmentry.llm.common.steps import select_id_and_text, task_count
from segmentry.llm.packing.tiers import balance_steps, pack_sequences
from segmentry.llm.packing.tokens import TOKEN_ID_DTYPE, Encoder

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tier bigint, "
    "step_id bigint, rank bigint, copy int, ids binary"
)
# Each task caches the chunks it has encoded, so processing several pools per task improves the hit rate.
_POOLS_PER_TASK = 6
# Per-row overhead, so that empty documents also count towards the pool size.
_BYTES_PER_ROW = 64
# Maximum number of copies of a row that get separate pools. Further copies reuse those pools round-robin; otherwise
# each would leave a nearly empty sequence.
_EPOCHS = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int = 0,
    tiers: Sequence[int] = (256, 512, 1024),
    ranks: int = 8,
    pool_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, and pack the tokens into sequences of the sizes in ``tiers``.

    Returns one row per piece: ``doc_id``; ``start`` and ``length`` within the document's ``doc_tokens``; the
    ``sequence_id`` and the ``offset`` in that sequence; the sequence's ``tier``, ``step_id`` and ``rank`` (out of
    ``ranks``); ``copy``, the zero-based index among duplicates of the source row; and ``ids``, as little-endian uint32
    values. Sequence and step ids are unique but not consecutive, and those of second copies sort after those of all
    first copies.

    A null or empty text produces only the end token. Every row is packed, including duplicates and rows with a null id.
    Pieces of equal length are ordered deterministically by document id and text. Other columns are ignored, and an
    empty input produces no pieces. A text is never split across pools, and its task needs roughly 20 times the text's
    size in memory.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or ranks < 1:
        raise InvalidOptionError(
            "Packing needs a positive context size and at least one rank."
        )
    if not Path(tokenizer_file).is_file():
        raise MissingInputError(f"The tokenizer {tokenizer_file} does not exist.")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_ids = None, {}
        for pool_id, rows in _iter_pools(batches, 2 * pool_bytes):
            encoder = encoder or Encoder(tokenizer_json)
            first_id = next_ids.get(pool_id, pool_id << 32)
            pieces = _pack_pool(
                rows,
                *_append_end_token(*encoder.encode(rows["text"]), end_id),
                tiers,
                ranks,
                first_id,
            )
            next_ids[pool_id] = pieces["sequence_id"][-1].as_py() + 1
            yield pieces
            release_memory()

    sized_df = select_id_and_text(docs).withColumn(
        "bytes", F.zeroifnull(F.octet_length("text")) + _BYTES_PER_ROW
    )
    num_pools = math.ceil((sized_df.agg(F.sum("bytes")).first()[0] or 1) / pool_bytes)
    row_hash = F.xxhash64("doc_id", "text")
    pooled_df = sized_df.withColumn("ticket", row_hash).withColumn(
        "pool", F.pmod("ticket", F.lit(num_pools)).cast("int")
    )
    num_tasks = min(
        num_pools, task_count(docs.sparkSession, num_pools, _POOLS_PER_TASK)
    )
    copy_index = (
        F.row_number().over(Window.partitionBy("pool", "ticket").orderBy("ticket")) - 1
    )
    numbered_df = pooled_df.repartitionById(num_tasks, F.col("pool")).withColumn(
        "copy", copy_index
    )
    epoch_pools_df = numbered_df.withColumn(
        "pool", F.col("pool") + F.col("copy") % _EPOCHS * num_pools
    )
    return epoch_pools_df.sortWithinPartitions("pool", "ticket", "copy").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to its tier and ``piece_lengths`` for the attention mask."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences_df = pieces.groupBy("step_id", "rank", "sequence_id", "tier").agg(
        sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids,
        (F.col("tier") * TOKEN_ID_DTYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.withColumns(
        {"ids": padded_ids, "piece_lengths": F.col("pieces.length")}
    ).drop("pieces")


def _iter_pools(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each pool's id and rows. A pool that duplicate rows push past ``max_bytes`` is yielded in several parts."""
    pending, current_key, pool_size = [], None, 0
    for batch in batches:
        pool_bounds = run_bounds(batch["pool"].to_numpy())
        for start, end in zip(pool_bounds[:-1], pool_bounds[1:], strict=True):
            pool_id = batch["pool"][start].as_py()
            offsets = counts_to_bounds(batch["bytes"].to_numpy()[start:end]) + (
                pool_size if current_key and current_key[0] == pool_id else 0
            )
            part_ids = offsets[:-1] // max_bytes
            pool_size = offsets[-1]
            part_bounds = run_bounds(part_ids)
            for part_start, part_end in zip(
                part_bounds[:-1], part_bounds[1:], strict=True
            ):
                if pending and current_key != (pool_id, part_ids[part_start]):
                    yield current_key[0], pa.concat_batches(pending)
                    pending = []
                current_key = (pool_id, part_ids[part_start])
                pending.append(batch.slice(start + part_start, part_end - part_start))
    if pending:
        yield current_key[0], pa.concat_batches(pending)


def _append_end_token(
    ids: np.ndarray, bounds: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def _pack_pool(
    rows: pa.RecordBatch,
    ids: np.ndarray,
    bounds: np.ndarray,
    tiers: Sequence[int],
    ranks: int,
    first_id: int,
) -> pa.RecordBatch:
    doc_tokens, records = np.diff(bounds), []
    sequences = pack_sequences(doc_tokens.tolist(), tiers)
    for sequence_index, (step, rank, sequence) in enumerate(
        balance_steps(sequences, ranks, tiers[-1])
    ):
        offset = 0
        for length, doc_index, start in sequence.pieces:
            records.append(
                (
                    doc_index,
                    start,
                    length,
                    first_id + sequence_index,
                    offset,
                    sequence.tier,
                    first_id + step,
                    rank,
                )
            )
            offset += length
    doc_indices, starts, lengths, *placement_columns = np.array(records, np.int64).T
    token_offsets = bounds[doc_indices] + starts
    token_slices = [
        ids[span] for span in map(slice, token_offsets, token_offsets + lengths)
    ]
    piece_tokens = to_binary_array(
        np.concatenate(token_slices), counts_to_bounds(lengths)
    )
    doc_ids, copy_indices = (
        rows[name].take(doc_indices) for name in ("doc_id", "copy")
    )
    columns = [
        doc_ids,
        starts,
        lengths,
        doc_tokens[doc_indices],
        *placement_columns,
        copy_indices,
        piece_tokens,
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in _PIECES_SCHEMA.split(", ")]
    )
