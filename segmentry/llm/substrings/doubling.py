"""Substring deduplication by level-wise doubling (after Karp, Miller and Rosenberg, 1972).

A window can occur in two documents only if both its halves do, so only the first level, of short windows, scans the
corpus. Each later level merges two surviving windows into one of twice the length, with a fingerprint derived from its
halves, without reading any text. This repeats until no candidates remain.

Each level takes two shuffles: by fingerprint, to find duplicate windows, and by document, to extend them. The number
of buckets scales with the number of windows, so per-task memory does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.llm.common.batches import release_memory, iter_text_blocks, make_text_udf
from segmentry.llm.common.steps import (
    checkpoint_and_count,
    select_id_and_text,
    checkpoint_settings,
    task_count,
)
from segmentry.llm.common.words import TokenizedTexts
from segmentry.llm.substrings import windows as steps
from segmentry.llm.substrings.parcels import (
    MESSAGE_SCHEMA,
    ShuffleRouting,
    forward_messages,
    deserialize_windows,
)
from segmentry.operators.common.sizing import as_lookup, materialize, create_local_df
from segmentry.sources.folders import scratch_folder

_WINDOWS_PER_BUCKET = 1_000_000
_PARCELS_PER_BLOCK = 4096
# With more buckets than this, each task processes several buckets sequentially.
_MAX_TASKS = 200_000
_BYTES_PER_WORD = 6
# Most windows shorter than this repeat by chance in a large corpus, so they would prune few candidates.
_MIN_SEED_WINDOW = 6
_SPANS_SCHEMA = "doc_id bigint, spans array<struct<start int, end int>>"


def window_lengths(window: int) -> Iterator[int]:
    """Yield each level's window length indefinitely: double the last, minus one where needed to hit ``window``."""
    lengths = [(window + 1) // 2, window]
    while (shorter := (lengths[0] + 1) // 2) >= _MIN_SEED_WINDOW:
        lengths.insert(0, shorter)
    yield from lengths
    while True:
        window *= 2
        yield window


def find_duplicate_passages(
    docs: DataFrame, window: int = 13, *, longest: int | None = None
) -> DataFrame:
    """Find passages where a document repeats ``window`` consecutive words of a document with a smaller ``doc_id``.

    Returns one row per such document: ``doc_id``; ``spans``, the maximal word ranges covered by duplicate windows, as
    ``start`` (zero-based) and ``end`` (exclusive); and ``longest_repeat``, the largest window length at which it still
    matches an earlier document. Its longest duplicate passage has at least that many words and fewer than twice as
    many. ``longest`` stops the doubling at that length instead of when no candidates remain; it does not affect the
    spans. ``docs`` should be materialized: it is read more than once, and a retried task must see the same row order.

    Repeats within a single document are ignored. Null texts have no words. Duplicate rows count as one document. Rows
    whose id is null or maps to several different texts cannot be ordered and are excluded. Other columns are ignored,
    and empty input gives an empty result. Each text is tokenized by a single task, and its duplicate windows are later
    collected in a single task, which needs about 30 times the text's size in memory.
    """
    if window < 2 or (longest is not None and longest < window):
        raise InvalidOptionError(
            "A window has at least two words, and the doubling has to reach it."
        )
    spark = docs.sparkSession
    rows = select_id_and_text(docs)
    lengths = window_lengths(window)
    length = next(lengths)
    candidates, routing = _build_seed_level(rows, length)
    level_results = [create_local_df(spark, [], f"{_SPANS_SCHEMA}, length int")]
    input_routing = routing

    # Each level is read only by the next, so at most two are on disk at a time.
    with ExitStack() as scratch_stack:
        for next_length in lengths:
            step = (
                next_length - length
                if longest is None or next_length <= longest
                else None
            )
            with scratch_stack.pop_all(), checkpoint_settings(spark):
                path = f"{scratch_stack.enter_context(scratch_folder(spark))}/level"
                level = _process_level(candidates, input_routing, routing, length, step)
                level.write.parquet(path, compression="uncompressed")
            level = spark.read.schema(level.schema).parquet(path)
            if length >= window:
                spans = F.when(F.lit(length == window), F.col("spans")).alias("spans")
                duplicates = level.filter("doc_id IS NOT NULL").select(
                    "doc_id", spans, F.lit(length).alias("length")
                )
                level_results.append(materialize(duplicates))
            num_candidates = level.agg(F.sum("windows")).first()[0]
            if not num_candidates:
                break
            candidates, length = (
                level.filter("address IS NOT NULL").select("address", "parcel"),
                next_length,
            )
            num_buckets = min(
                routing.buckets, task_count(spark, num_candidates, _WINDOWS_PER_BUCKET)
            )
            input_routing, routing = routing, ShuffleRouting(
                num_buckets, _PARCELS_PER_BLOCK
            )

    results_by_doc = reduce(DataFrame.unionByName, level_results).groupBy("doc_id")
    return results_by_doc.agg(
        F.max("spans").alias("spans"), F.max("length").alias("longest_repeat")
    )


def remove_duplicate_passages(
    docs: DataFrame, window: int = 13, *, longest: int | None = None
) -> DataFrame:
    """Remove the passages found by :func:`find_duplicate_passages` from the texts, including trailing whitespace.

    Returns one row per input row: ``document``, a struct of all its columns with the deduplicated ``text``; and
    ``n_words``, ``n_removed``, ``spans`` and ``longest_repeat`` (0 without duplicates), which refer to the input text.
    The rest of each text is unchanged, and a null text stays null.
    """
    passages = as_lookup(find_duplicate_passages(docs, window, longest=longest))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("document")
    )
    spans = F.coalesce("spans", F.array())
    cleaned = make_text_udf(_remove_spans, "text binary, n_words bigint")(
        F.col("document.text").cast("binary"), spans
    )
    joined = rows.join(passages, "doc_id", "left").withColumn("cut", cleaned)
    text = F.coalesce(F.col("cut.text").cast("string"), "document.text")
    n_removed = F.aggregate(
        spans, F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return joined.select(
        F.col("document").withField("text", text).alias("document"),
        "cut.n_words",
        n_removed.cast("bigint").alias("n_removed"),
        spans.alias("spans"),
        F.zeroifnull("longest_repeat").alias("longest_repeat"),
    )


def _build_seed_level(rows: DataFrame, length: int) -> tuple[DataFrame, ShuffleRouting]:
    """Return the shuffle messages for all first-level windows and the routing to their buckets."""
    text_hash = F.xxhash64("text")
    doc_stats = rows.groupBy("doc_id").agg(
        (F.min(text_hash) < F.max(text_hash)).alias("ambiguous"),
        F.sum(F.octet_length("text")).alias("bytes"),
    )
    doc_stats, total_bytes = checkpoint_and_count(doc_stats, F.col("bytes"))
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        shuffle_partitions,
        task_count(
            rows.sparkSession, total_bytes / _BYTES_PER_WORD, _WINDOWS_PER_BUCKET
        ),
    )
    routing = ShuffleRouting(num_buckets, _PARCELS_PER_BLOCK)

    def emit_seed_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                fingerprinted = steps.seed_windows(
                    batch["doc_id"][block].to_numpy(), batch["text"][block], length
                )
                yield steps.partition_by_fingerprint(*fingerprinted, routing)

    ambiguous_ids = as_lookup(doc_stats.filter("ambiguous").select("doc_id"))
    return (
        rows.filter("doc_id IS NOT NULL")
        .join(ambiguous_ids, "doc_id", "left_anti")
        .mapInArrow(emit_seed_windows, MESSAGE_SCHEMA),
        routing,
    )


def _process_level(
    candidates: DataFrame,
    input_routing: ShuffleRouting,
    routing: ShuffleRouting,
    length: int,
    step: int | None,
) -> DataFrame:
    """Find the duplicates among candidate windows of one length and build the next level's candidates.

    Each output row holds a document's spans, a message of longer candidates, or a candidate count. ``input_routing`` is
    the previous level's routing, which addressed the candidates and may have more buckets and hops than ``routing``.
    """

    def filter_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = deserialize_windows(batches)
        steps.update_window_states(windows)
        yield steps.partition_by_document(
            windows.compress(windows["state"] != steps.ALONE), routing
        )
        release_memory()

    def emit_spans_and_extend(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        windows, positions = steps.sort_by_position(
            steps.resolve_local_duplicates(deserialize_windows(batches))
        )
        extended, routing_keys = (
            steps.extend(windows, positions, step)
            if step
            else (windows[:0], np.empty(0, np.uint64))
        )
        outputs = [
            steps.merge_duplicate_spans(windows, positions, length),
            steps.partition_by_fingerprint(extended, routing_keys, routing),
            pa.record_batch({"windows": [len(extended)]}),
        ]
        yield from pa.concat_tables(
            map(pa.table, outputs), promote_options="default"
        ).to_batches()
        release_memory()

    tasks = min(routing.buckets, _MAX_TASKS)
    repeated = _apply_per_bucket(
        candidates, input_routing, tasks, filter_repeated, MESSAGE_SCHEMA
    )
    return _apply_per_bucket(
        repeated,
        routing,
        tasks,
        emit_spans_and_extend,
        f"{_SPANS_SCHEMA}, {MESSAGE_SCHEMA}, windows bigint",
    )


def _apply_per_bucket(
    messages: DataFrame,
    routing: ShuffleRouting,
    tasks: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    for width, next_width in pairwise(routing.widths):
        messages = _reshuffle_messages(messages, tasks, width, next_width)
    return (
        messages.repartitionById(tasks, F.col("address"))
        .groupBy("address")
        .applyInArrow(func, schema)
    )


def _reshuffle_messages(
    messages: DataFrame, tasks: int, width: int, next_width: int
) -> DataFrame:
    """Spread the messages for each range of ``width`` buckets over ``width`` groups and repack them for the next hop.

    The salt is derived from the partition id, so a retried task sends its messages to the same groups.
    """

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield forward_messages(batch, next_width)

    salted = messages.withColumn(
        "depot", F.col("address") * width + F.spark_partition_id() % width
    )
    return (
        salted.repartitionById(tasks, F.col("depot"))
        .groupBy("depot")
        .applyInArrow(repack, MESSAGE_SCHEMA)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, object]:
    """Return each text with its spans removed (null if it has none) and its original word count."""
    words = TokenizedTexts.of(texts)
    cleaned_texts = [None] * len(texts)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            cleaned_texts[row] = words.without(
                row, [(span["start"], span["end"]) for span in row_spans]
            )
    return {"text": pa.array(cleaned_texts, pa.binary()), "n_words": words.counts}
