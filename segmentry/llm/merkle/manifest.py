"""Build and store the manifest as a content-addressed DAG whose records map a node's digest to its children's digests.

Each source has a Merkle tree over its documents, and a top-level tree combines their subroots. Ranks are computed with
range partitioning and each shuffle builds several levels of small subtrees, so neither a huge source nor a large number
of sources ends up in a single task. Each subtree's records are stored as one *pack*, keyed by its root digest.

All digests are SHA-256 in lowercase hex. A node's digest is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.llm.common.steps import checkpoint_and_count, limit_partitions
from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.ordering import (
    balanced_sort,
    with_row_number,
    with_prefix_sums,
)
from segmentry.operators.common.sizing import materialize, create_local_df
from segmentry.sources.files import require_columns, write_parquet
from segmentry.sources.folders import job_folder
from segmentry.sources.publishing import Published, publishing

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PACKS_SCHEMA = "digest string, records array<struct<digest string, children array<string>>>, level int"
_SUMMARY_SCHEMA = "root string, fields array<string>, arity int, size bigint, source_levels int, pack_levels array<int>"
# Maximum number of input nodes per subtree built in a single shuffle.
_NODES_PER_BLOCK = 1000


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. Levels up to ``source_levels`` belong to the per-source trees, the rest to the top-level tree.

    ``packs`` has ``digest``, ``records`` and ``level``, one of ``pack_levels``; identical subtrees share a pack.
    ``sources`` has ``source``, its rank ``tree``, ``leaves``, ``height`` and ``subroot``. Each of the ``size`` rows of
    ``leaves`` has ``doc_id``, ``leaf`` and the leaf's location: ``tree``, ``height`` and ``rank``. ``root`` is None for
    an empty corpus.
    """

    packs: DataFrame
    sources: DataFrame
    leaves: DataFrame
    root: str | None
    fields: list[str]
    arity: int
    size: int
    source_levels: int
    pack_levels: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load the most recently published manifest from ``folder``."""
        path = Published(spark, folder).require("manifest", "Build it first.")
        sources, leaves, summary = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("sources", "leaves", "summary")
        )
        return cls(
            spark.read.schema(_PACKS_SCHEMA).parquet(f"{path}/packs"),
            sources,
            leaves,
            **summary.first().asDict(),
        )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Compute a row's digest. Each field is length-prefixed as ``<byte count>:<text>``, or encoded as ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def build_manifest(
    docs: DataFrame,
    output_dir: str | None = None,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    arity: int = 3,
) -> Manifest:
    """Hash the ``fields`` of every row and publish the Merkle trees to ``output_dir`` (default: a new shared folder).

    A source's leaves are sorted by ``doc_id`` and sources are sorted bytewise, both ascending with nulls first. Each
    group of ``arity`` consecutive nodes is hashed into a parent until one node remains; the last group may be smaller.
    A source's only leaf is also its subroot, and a single subroot is also the root.

    Every row becomes a leaf, including duplicates; rows with the same id are sorted by digest. Null and empty values
    hash differently. Other columns are ignored. Texts are read once, hashed without truncation, and never shuffled.
    """
    if not 2 <= arity <= _NODES_PER_BLOCK:
        raise InvalidOptionError(f"A node has from 2 to {_NODES_PER_BLOCK} children.")
    require_columns(
        docs.columns, ["doc_id", "source", *fields], "The table of documents"
    )
    spark = docs.sparkSession
    folder = job_folder(docs.sparkSession, output_dir, "manifest")
    sources, leaves = _rank_sources_and_leaves(docs, fields, arity)
    level_aggs = F.zeroifnull(F.max("height")), _tree_height(F.count("*"), arity)
    num_leaves, source_levels, top_levels = sources.agg(
        F.zeroifnull(F.sum("leaves")), *level_aggs
    ).first()

    with publishing(spark, folder) as run_dir:
        path = f"{run_dir}/manifest"
        partitioned_leaves = leaves.repartition(
            "tree", F.expr(f"rank div {_NODES_PER_BLOCK}")
        )
        leaves = write_parquet(
            limit_partitions(partitioned_leaves, num_leaves), path, "leaves"
        )
        source_packs, subroots = _build_trees(
            leaves.withColumnRenamed("leaf", "digest"), num_leaves, source_levels, arity
        )
        top_leaves = subroots.selectExpr(
            "0L AS tree", f"{top_levels} AS height", "tree AS rank", "digest"
        )
        top_packs, root_df = _build_trees(top_leaves, num_leaves, top_levels, arity)
        packs = source_packs.union(
            top_packs.withColumn("level", F.col("level") + source_levels)
        )
        packs = limit_partitions(packs.dropDuplicates(["level", "digest"]), num_leaves)
        pack_levels = _pack_levels(source_levels, arity) + [
            source_levels + n for n in _pack_levels(top_levels, arity)
        ]
        summary = (
            root_df.agg(F.max("digest")).first()[0],
            fields,
            arity,
            num_leaves,
            source_levels,
            pack_levels,
        )
        write_parquet(packs, path, "packs", partition_by="level")
        sources = sources.join(subroots.selectExpr("tree", "digest AS subroot"), "tree")
        write_parquet(limit_partitions(sources, num_leaves), path, "sources")
        write_parquet(
            create_local_df(spark, [summary], _SUMMARY_SCHEMA), path, "summary"
        )
    return Manifest.load(spark, folder)


def _tree_height(num_leaves: Column, arity: int) -> Column:
    """Return the height of a tree with ``num_leaves`` leaves."""
    powers = [arity**level for level in range(int(math.log(2**62, arity)) + 1)]
    return F.size(F.filter(F.lit(powers), lambda power: power < num_leaves))


def _rank_sources_and_leaves(
    docs: DataFrame, fields: Sequence[str], arity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ranked sources (without subroots) and leaves. The join key is a struct so that null sources match."""
    key = F.struct(F.col("source").cast("string").alias("source")).alias("key")
    hashed, size = checkpoint_and_count(
        docs.select(
            key, F.col("doc_id").cast("bigint"), leaf_digest(fields).alias("leaf")
        )
    )
    leaf_counts = hashed.groupBy("key").agg(
        F.count("*").alias("leaves"), F.lit(1).alias("one")
    )
    sources = with_prefix_sums(
        limit_partitions(leaf_counts, size),
        ["key"],
        {"tree": "one", "leaves_before": "leaves"},
    )
    sources = materialize(
        limit_partitions(
            sources.withColumn("height", _tree_height(F.col("leaves"), arity)), size
        )
    )

    ordered = with_row_number(
        balanced_sort(hashed, [F.col("key.source"), F.col("doc_id"), F.col("leaf")]),
        "position",
    )
    leaves = lookup_join(ordered, sources, ["key"]).withColumn(
        "rank", F.expr("position - 1 - leaves_before")
    )
    return (
        sources.select("key.source", "tree", "leaves", "height"),
        leaves.select("doc_id", "leaf", "tree", "height", "rank"),
    )


def _pack_levels(height: int, arity: int) -> list[int]:
    """Return the levels at which packs are rooted in a tree of the given height."""
    stride = int(math.log(_NODES_PER_BLOCK, arity))
    return [min(base_level + stride, height) for base_level in range(0, height, stride)]


def _build_trees(
    nodes: DataFrame, max_leaves: int, num_levels: int, arity: int
) -> tuple[DataFrame, DataFrame]:
    """Build trees from at most ``max_leaves`` leaves, returning all packs and each tree's root.

    ``nodes`` holds the leaves, with columns ``tree``, ``height``, ``rank`` and ``digest``.
    """

    @F.udf(
        "digest string, records array<struct<digest string, children array<string>>>",
        useArrow=False,
    )
    def build_subtree(digests: list[str], height: int) -> tuple[str, list]:
        records = {}
        for _ in range(height):
            child_groups = [
                digests[start : start + arity]
                for start in range(0, len(digests), arity)
            ]
            digests = [
                hashlib.sha256("".join(children).encode()).hexdigest()
                for children in child_groups
            ]
            records.update(zip(digests, child_groups, strict=True))
        return digests[0], list(records.items())

    packs = create_local_df(nodes.sparkSession, [], _PACKS_SCHEMA)
    for base_level, level in pairwise([0, *_pack_levels(num_levels, arity)]):
        ordered_digests = F.sort_array(F.collect_list(F.struct("rank", "digest")))[
            "digest"
        ].alias("digests")
        blocks = nodes.groupBy(
            "tree",
            "height",
            F.expr(f"rank div {arity ** (level - base_level)} AS rank"),
        ).agg(ordered_digests)
        subtree = build_subtree(
            "digests", F.least("height", F.lit(level)) - base_level
        ).alias("built")
        nodes = limit_partitions(blocks, max_leaves).select(
            "tree", "height", "rank", subtree
        )
        nodes = materialize(nodes).select("tree", "height", "rank", "built.*")
        packs = packs.union(
            nodes.filter(F.col("height") > base_level).select(
                "digest", "records", F.lit(level)
            )
        )
    return packs, nodes
