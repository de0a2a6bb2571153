"""Exact prefix and positional filters (Xiao, Wang, Lin and Yu, 2008) for documents that the LSH trees cannot separate.

Pages that share a template match on most MinHash tokens, so they stay in one node and pass the sketch filter without being
near duplicates. Their shingles are sorted in a global order, rarest first. The overlap of two sets is bounded by the shorter
suffix starting at their first common shingle. For such pages that bound is too low, as their unique shingles all sort first.

Documents are grouped into blocks. Each block pre-aggregates its shingle counts before the shuffle and joins the totals
back, so a template's shingles are shuffled once per block rather than once per page.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.common.arrays import (
    to_list_array,
    counts_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
)
from segmentry.llm.common.batches import make_text_udf
from segmentry.llm.common.steps import checkpoint_and_count
from segmentry.llm.near_duplicates.shingles import shingle_sets
from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.sizing import materialize

_DOCUMENTS_PER_BLOCK = 1024


def build_prefix_nodes(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Assign ``texts`` (``doc_id``, ``component``, ``text``) to nodes so that every similar cross-component pair shares one.

    A node is a shingle that could be the first common shingle of such a pair. Returns one row per node member: ``node``,
    its ``size``, the member's ``doc_id``, and ``leader``, the member most likely to be similar to the others.
    """

    def compute_shingle_lists(text_block: pa.Array) -> dict[str, pa.Array]:
        sets = shingle_sets(text_block, shingle_words)
        return {
            "shingles": to_list_array(
                np.concatenate(sets).view(np.int64),
                counts_to_bounds(list(map(len, sets))),
            )
        }

    shingles = make_text_udf(compute_shingle_lists, "shingles array<bigint>")("text")[
        "shingles"
    ].alias("shingles")
    block_id = F.expr(
        f"monotonically_increasing_id() div {_DOCUMENTS_PER_BLOCK} AS block"
    )
    sets = materialize(
        texts.hint("rebalance").select("doc_id", "component", block_id, shingles)
    )
    block_counts = materialize(
        sets.mapInArrow(
            _count_shingles_per_block,
            "block long, node long, holders long, low long, high long",
        )
    )
    doc_frequencies = block_counts.groupBy("node").agg(
        F.sum("holders").alias("holders"), F.expr("min(low) < max(high) AS is_shared")
    )

    # Shingles that occur in only one component are treated as the rarest, so they can be omitted.
    shared_shingles = lookup_join(
        block_counts.select("block", "node"),
        doc_frequencies.filter("is_shared").drop("is_shared"),
        ["node"],
    )
    prefix_rows = (
        sets.groupBy("block")
        .cogroup(shared_shingles.groupBy("block"))
        .applyInArrow(
            lambda block_sets, frequencies: _compute_prefixes(
                block_sets, frequencies, threshold
            ),
            "node long, doc_id long, component long, n long, largest_partner long",
        )
    )
    prefixes, _ = checkpoint_and_count(prefix_rows)

    spans_components = (F.min("component") < F.max("component")).alias("has_strangers")
    size_bound_aggs = F.min("n").alias("smallest"), F.max("largest_partner").alias(
        "largest"
    )
    size_bounds = (
        prefixes.groupBy("node")
        .agg(*size_bound_aggs, spans_components)
        .filter("has_strangers")
        .drop("has_strangers")
    )
    candidates = lookup_join(
        prefixes, size_bounds.filter("smallest <= largest"), ["node"]
    )
    members, _ = checkpoint_and_count(
        candidates.filter("largest_partner >= smallest AND n <= largest")
    )
    leader = F.min_by("doc_id", F.struct(-F.col("largest_partner"), "doc_id")).alias(
        "leader"
    )
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"), leader, spans_components
    )
    return lookup_join(
        members.select("node", "doc_id"),
        nodes.filter("has_strangers").drop("has_strangers"),
        ["node"],
    )


def _count_shingles_per_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the document count and the minimum and maximum component id for each block and shingle."""
    for batch in batches:
        row_indices = pc.list_parent_indices(batch["shingles"])
        occurrences = pa.table(batch.select(["block", "component"]).take(row_indices))
        occurrences = occurrences.append_column(
            "node", batch["shingles"].flatten()
        ).group_by(["block", "node"], use_threads=False)
        counts = occurrences.aggregate(
            [("component", "count"), ("component", "min"), ("component", "max")]
        )
        renames = {
            "component_count": "holders",
            "component_min": "low",
            "component_max": "high",
        }
        yield from counts.rename_columns(renames).select(
            ["block", "node", *renames.values()]
        ).to_batches()


def _compute_prefixes(
    sets: pa.Table, frequencies: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the shared shingles in each document's prefix, each with the largest set size that could still match."""
    shingles_by_frequency = frequencies.sort_by(
        [("holders", "descending"), ("node", "ascending")]
    )["node"].combine_chunks()
    sizes = pc.list_value_length(sets["shingles"]).to_numpy().astype(np.int64)
    ranks = (
        pc.index_in(pc.list_flatten(sets["shingles"]), shingles_by_frequency)
        .fill_null(-1)
        .to_numpy()
    )
    row_indices, ranks = np.divmod(
        np.sort(
            ((bounds_to_row_indices(counts_to_bounds(sizes)) << 32) + ranks)[ranks >= 0]
        ),
        1 << 32,
    )
    counts = np.diff(run_bounds(row_indices))
    suffix_lengths = concat_ranges(np.ones_like(counts), counts)
    set_sizes = sizes[row_indices]
    # At threshold t, the overlap of a similar pair is at least t / (1 + t) times the sum of the two set sizes.
    numerator = threshold.numerator
    denominator = threshold.denominator
    id_columns = {
        name: sets[name].take(row_indices) for name in ("doc_id", "component")
    }
    columns = {"node": shingles_by_frequency.take(ranks), **id_columns, "n": set_sizes}
    columns["largest_partner"] = (
        suffix_lengths * (numerator + denominator) // numerator - set_sizes
    )
    return pa.table(columns).filter(
        suffix_lengths * denominator >= set_sizes * numerator
    )
