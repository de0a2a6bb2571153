"""Near-duplicate detection with a chosen-path set similarity join.

Identical shingle sets are deduplicated first. The rest descend random trees, branching on MinHash tokens, until their
nodes are small. Small nodes get an all-pairs comparison, first on sketches and then on full sets. Only verified edges count.

Near duplicates stay in the same node, so a node containing a huge cluster of them never becomes small. To handle this,
every document is compared with its best candidate before each round, which connects such clusters in linear time. After
that, only members outside a node's largest component count towards its size, and only they are compared with all others.
Nodes are split into tiles of bounded size, so no cluster lands in a single task and no step enumerates a cluster's pairs.

Pages that share a template also stay in the same node, but never match. A node is *hot* if many of its best candidates fail
verification. Its members are removed from the trees and only compared where the exact filters in :mod:`prefixes` allow a match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.llm.common.batches import make_text_udf
from segmentry.llm.common.components import ConnectedComponents
from segmentry.llm.common.steps import (
    checkpoint_and_count,
    select_id_and_text,
    release_broadcasts,
    checkpoint_settings,
    drop_size_estimate,
)
from segmentry.llm.near_duplicates.comparing import (
    find_best_matches,
    verify_candidates,
    find_candidate_groups,
)
from segmentry.llm.near_duplicates.prefixes import build_prefix_nodes
from segmentry.llm.near_duplicates.shingles import SKETCH_SIZE, compute_signatures
from segmentry.llm.near_duplicates.trees import LshForest
from segmentry.operators.common.joins import LookupTable, lookup_join
from segmentry.operators.common.sizing import as_lookup, repartition_by_key

# A pair is pruned only if its sketch similarity is this many standard deviations below the threshold.
_SKETCH_DEVIATIONS = 4
# Nodes that are still large in this round do not shrink by branching, so they also get an all-pairs comparison, tile by tile.
_LAST_ROUND = 6
# A node is hot if more than this many of its members are not connected to their best candidate.
_LARGE_GROUP_SIZE = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
    recall: float = 0.999,
    leaf_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group documents into connected components, linking those with a shingle Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased before comparison. ``recall`` is the probability of finding a pair exactly at the
    threshold, at any tree depth; it is much higher for more similar pairs and shallow nodes. A node is small if at most
    ``leaf_size`` of its members are outside its largest component.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and
    ``kept`` (whether that is the row's own id). A text shorter than one shingle counts as a single shingle. A text with
    no words matches nothing. A row with a null id also matches nothing, and is kept. Rows that share an id are treated as
    one document, which matches whatever any of its texts matches. Extra columns are ignored, and empty input gives an
    empty result. Each text is shingled whole in a single task, which needs about 20 times the text's size in memory.
    """
    if not (
        0 < threshold <= 1 and 0 < recall < 1 and shingle_words > 0 and leaf_size > 0
    ):
        raise InvalidOptionError(
            "Threshold and recall lie between 0 and 1, and shingles and leaves are not empty."
        )
    texts_df = select_id_and_text(docs)
    signature_udf = make_text_udf(
        lambda texts: compute_signatures(texts, shingle_words),
        "n_shingles bigint, fingerprint binary, sketch binary",
    )
    signatures, _ = checkpoint_and_count(
        texts_df.select("doc_id", signature_udf("text").alias("set")).select(
            "doc_id", "set.*"
        )
    )
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    id_range_aggs = F.min("doc_id").alias("a"), F.max("doc_id").alias("last")
    distinct_sets, _ = checkpoint_and_count(
        valid_signatures.groupBy("fingerprint", "sketch").agg(*id_range_aggs)
    )
    release_broadcasts(docs.sparkSession)
    with checkpoint_settings(docs.sparkSession):
        duplicate_sets = distinct_sets.filter("a < last").select("fingerprint", "a")
        duplicate_edges = lookup_join(
            valid_signatures.selectExpr("fingerprint", "doc_id AS b"),
            duplicate_sets,
            ["fingerprint"],
        )
        sketches = LookupTable.of(distinct_sets.selectExpr("a AS doc_id", "sketch"))
        similarity_join = _SimilarityJoin(
            texts_df,
            sketches,
            LshForest(threshold, recall, seed),
            shingle_words,
            leaf_size,
        )
        components = similarity_join.run(
            ConnectedComponents.unlinked(docs.sparkSession).linked(duplicate_edges)
        )
    labelled = components.with_root(
        signatures.select("doc_id", "n_shingles"), "doc_id", "component_id"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per group returned by :func:`find_near_duplicate_groups`."""
    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )
    id_counts = groups.groupBy("doc_id", "kept").agg(F.count("*").alias("rows"))
    flagged_docs = keyed_docs.join(
        as_lookup(id_counts.filter("NOT kept OR rows > 1")), "doc_id", "left"
    )
    deduplicated = (
        flagged_docs.filter("kept")
        .groupBy("doc_id")
        .agg(F.min_by("row", F.xxhash64("row.text")).alias("row"))
    )
    return (
        flagged_docs.filter("kept IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    texts: DataFrame
    sketches: LookupTable
    forest: LshForest
    shingle_words: int
    leaf_size: int

    def run(self, components: ConnectedComponents) -> ConnectedComponents:
        """Add the edges between similar but non-identical shingle sets to ``components``."""
        frontier = self.forest.roots(self.sketches.rows)
        for round_number in range(1, _LAST_ROUND + 1):
            assignments = self.forest.descend(frontier)
            shared_nodes = (
                assignments.groupBy("node")
                .agg(F.count("*").alias("size"))
                .filter("size > 1")
            )
            members, _ = checkpoint_and_count(
                lookup_join(assignments, shared_nodes, ["node"])
            )
            pairs_and_count = self._seats(self._promising_pairs(members, components))
            components = self._confirm(*pairs_and_count, components)
            members = members.withColumn("is_leaf", F.lit(round_number == _LAST_ROUND))
            if round_number == 1:
                members, components = self._with_crowds_thinned(
                    members, pairs_and_count[0], components
                )

            is_small = (F.col("outsiders") <= self.leaf_size) | F.col("is_leaf")
            unresolved, num_in_large_nodes = checkpoint_and_count(
                self._unsettled(members, components), (~is_small).cast("int")
            )
            components = self._confirm(
                *self._seats(self._suspects(unresolved.filter(is_small))), components
            )
            if not num_in_large_nodes:
                break
            remaining = drop_size_estimate(
                unresolved.filter(~is_small).select("node", "doc_id")
            )
            frontier = self.sketches.joined_to(remaining, ["doc_id"])
        return components

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.forest.threshold).limit_denominator(10**6)

    def _with_crowds_thinned(
        self,
        members: DataFrame,
        checked_pairs: DataFrame,
        components: ConnectedComponents,
    ) -> tuple[DataFrame, ConnectedComponents]:
        """Replace nodes that contain only hot-node members with prefix nodes, and compare members with those nodes' leaders."""
        grouped_pairs = components.with_root(
            checked_pairs, "doc_id", "component"
        ).groupBy("meeting")
        pair_results = grouped_pairs.agg(
            F.max("doc_id").alias("doc_id"),
            F.expr("min(component) < max(component) AS has_failed"),
        )
        unmatched_docs, count = checkpoint_and_count(
            pair_results.filter("has_failed").select("doc_id")
        )
        if count <= _LARGE_GROUP_SIZE:
            return members, components
        failures_per_node = (
            members.join(as_lookup(unmatched_docs), "doc_id").groupBy("node").count()
        )
        hot_nodes, count = checkpoint_and_count(
            failures_per_node.filter(F.col("count") > _LARGE_GROUP_SIZE).select("node")
        )
        if not count:
            return members, components

        release_broadcasts(members.sparkSession)
        hot_docs = as_lookup(
            lookup_join(members, hot_nodes, ["node"]).select("doc_id").distinct()
        )
        texts = self.texts.join(
            as_lookup(components.with_root(hot_docs, "doc_id", "component")), "doc_id"
        )
        in_large_node = F.col("size") > _LARGE_GROUP_SIZE
        prefix_nodes, count = checkpoint_and_count(
            build_prefix_nodes(texts, self.shingle_words, self._threshold),
            in_large_node.cast("int"),
        )
        if count:
            leader = F.max_by("leader", F.struct("size", "node"))
            pairs = (
                prefix_nodes.filter(in_large_node)
                .groupBy("doc_id")
                .agg(F.array(leader, "doc_id").alias("members"))
            )
            components = self._confirm(*self._seats(pairs), components)
        retained_nodes = (
            members.join(hot_docs, "doc_id", "left_anti").select("node").distinct()
        )
        prefix_nodes = prefix_nodes.drop("leader").withColumn("is_leaf", F.lit(True))
        return (
            checkpoint_and_count(
                lookup_join(members, retained_nodes, ["node"]).unionByName(prefix_nodes)
            )[0],
            components,
        )

    def _agreement(self, deviations: float) -> int:
        """Return the number of matching sketch tokens that is ``deviations`` standard deviations from the threshold."""
        threshold = self.forest.threshold
        return max(
            1,
            math.floor(
                SKETCH_SIZE * threshold
                + deviations * math.sqrt(SKETCH_SIZE * threshold * (1 - threshold))
            ),
        )

    def _slices(self, members: Column) -> Column:
        """Return the number of hash buckets for the given member count. A tile holds one or two buckets."""
        return F.ceil(members / math.ceil(self.leaf_size / 4))

    def _as_tiles(self, members: DataFrame, tile_key: Column) -> DataFrame:
        tiled = self.sketches.joined_to(
            members.select(tile_key.alias("tile"), "doc_id", "component"), ["doc_id"]
        )
        return repartition_by_key(tiled, "tile").sortWithinPartitions("tile", "doc_id")

    def _promising_pairs(
        self, members: DataFrame, components: ConnectedComponents
    ) -> DataFrame:
        """Return at most one candidate pair per document. Each node buckets a cluster differently, so the pairs span it."""
        min_matches = self._agreement(-_SKETCH_DEVIATIONS)
        match_cap = self._agreement(2)
        tile_key = F.xxhash64(
            "node", F.pmod(F.xxhash64("node", "doc_id"), self._slices(F.col("size")))
        )
        matches = self._as_tiles(
            components.with_root(members, "doc_id", "component"), tile_key
        ).mapInArrow(
            lambda batches: find_best_matches(batches, min_matches, match_cap),
            "doc_id bigint, partner bigint, agreement bigint",
        )
        best_match = F.min_by("partner", F.struct(-F.col("agreement"), "partner"))
        return (
            matches.groupBy("doc_id")
            .agg(F.array(best_match, "doc_id").alias("members"))
            .select("members")
        )

    def _unsettled(
        self, members: DataFrame, components: ConnectedComponents
    ) -> DataFrame:
        """Return members of multi-component nodes, with the node's largest component and the member count outside it."""
        labelled = components.with_root(members, "doc_id", "component")
        component_sizes = labelled.groupBy("node", "size", "component").agg(
            F.count("*").alias("insiders")
        )
        nodes = (
            component_sizes.filter("insiders < size")
            .groupBy("node")
            .agg(
                F.max_by("component", F.struct("insiders", "component")).alias(
                    "largest"
                ),
                F.min(F.expr("size - insiders")).alias("outsiders"),
            )
        )
        return lookup_join(labelled, nodes, ["node"])

    def _suspects(self, members: DataFrame) -> DataFrame:
        """Return candidate groups covering every pair in a node that passes the sketch filter and is not yet connected.

        Members outside the largest component are hashed into the first buckets, and members inside it into the rest.
        Each outside bucket shares a tile with every other bucket.
        """
        min_matches = self._agreement(-_SKETCH_DEVIATIONS)
        num_outside_buckets = self._slices(F.col("outsiders"))
        num_inside_buckets = self._slices(F.expr("size - outsiders"))
        is_inside = F.expr("component = largest")
        member_hash = F.xxhash64("node", "doc_id")
        bucket = F.when(
            is_inside, num_outside_buckets + F.pmod(member_hash, num_inside_buckets)
        ).otherwise(F.pmod(member_hash, num_outside_buckets))
        other_buckets = F.sequence(
            F.lit(0),
            F.when(is_inside, num_outside_buckets).otherwise(
                num_outside_buckets + num_inside_buckets
            )
            - 1,
        )
        replicated = members.withColumns(
            {"own": bucket, "other": F.explode(other_buckets)}
        ).filter("own <> other")
        tiles = self._as_tiles(
            replicated,
            F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")),
        )
        return tiles.mapInArrow(
            lambda batches: find_candidate_groups(batches, min_matches),
            "members array<bigint>",
        ).distinct()

    def _seats(self, candidate_groups: DataFrame) -> tuple[DataFrame, int]:
        """Explode candidate groups to one row per group id (``meeting``) and ``doc_id``. Return the rows and their count."""
        release_broadcasts(candidate_groups.sparkSession)
        groups_with_ids = candidate_groups.withColumn(
            "meeting", F.monotonically_increasing_id()
        )
        return checkpoint_and_count(
            groups_with_ids.select("meeting", F.explode("members").alias("doc_id"))
        )

    def _confirm(
        self, candidates: DataFrame, count: int, components: ConnectedComponents
    ) -> ConnectedComponents:
        """Co-locate the texts of each candidate group, and add the edges that pass verification on full shingle sets."""
        shingle_words = self.shingle_words
        threshold = self._threshold
        if not count:
            return components
        release_broadcasts(candidates.sparkSession)
        candidate_texts = self.texts.join(
            as_lookup(components.with_root(candidates, "doc_id", "component")), "doc_id"
        )
        edges = (
            repartition_by_key(candidate_texts, "meeting")
            .sortWithinPartitions("meeting")
            .mapInArrow(
                lambda batches: verify_candidates(batches, shingle_words, threshold),
                "a bigint, b bigint",
            )
        )
        edges, count = checkpoint_and_count(edges)
        return components.linked(edges) if count else components
