"""Merkle inclusion proofs, generated by top-down traversal of the manifest's DAG.

Each request starts at the root digest. At each level it looks up the children of the current digest, follows the child
selected by the next digit of its rank, and records the siblings. The proof is these path segments in reverse order.

Each join on the digest fetches a pack of records that covers several levels. Adjacent requests are batched into one
row, a request group, which splits where their digits differ. Per-request paths are only built after the last shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.common.arrays import to_list_array, counts_to_bounds
from segmentry.llm.common.steps import (
    checkpoint_and_count,
    limit_partitions,
    checkpoint_settings,
    task_count,
)
from segmentry.llm.merkle.manifest import Manifest, leaf_digest
from segmentry.operators.common.joins import LookupTable, lookup_join
from segmentry.operators.common.matrices import blocks
from segmentry.operators.common.ordering import balanced_sort
from segmentry.operators.common.sizing import materialize
from segmentry.sources.files import require_columns

# A path segment is the concatenation of a node's child digests. This placeholder replaces the child on the proof path.
PATH_PLACEHOLDER = "*"
_POSITION_FIELDS = ("tree", "rank", "height")
_PARTY_SIZE, _REQUESTS_PER_TASK = 1024, 50_000


class _DescentStep(NamedTuple):
    """One tree level. The child index is ``position[field] // weight % arity``. Trees shorter than ``height`` skip it."""

    field: str
    weight: int
    arity: int
    height: int


class _RequestGroup(NamedTuple):
    digest: str
    subroot: str
    path: list[str]
    places: list[dict]


def generate_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Generate an inclusion proof for each request. ``requests`` holds rows of ``manifest.leaves``, plus any extra columns.

    Returns one row per request, including duplicates: ``request``, a struct of its columns; the ``leaf``, ``subroot``
    and ``root`` on its path; ``proof``, one segment per level from the leaf up; and ``folded_root``, the root recomputed
    from the request's own ``leaf`` and that proof. The job fails if a record is missing from the DAG.
    """
    require_columns(requests.columns, [*_POSITION_FIELDS, "leaf"], "The requests")
    spark = requests.sparkSession
    root = F.lit(manifest.root).cast("string")
    members = balanced_sort(
        requests.select(*_POSITION_FIELDS, F.struct("*").alias("request")),
        [F.col("tree"), F.col("rank")],
    )
    group_id = F.expr(f"monotonically_increasing_id() div {_PARTY_SIZE}").alias("party")
    grouped = (
        members.select(group_id, F.struct("*").alias("member"))
        .groupBy("party")
        .agg(F.collect_list("member"))
    )
    initial_state = {
        "digest": root,
        "subroot": root,
        "path": F.array().cast("array<string>"),
    }
    groups = grouped.toDF("party", "members").withColumns(initial_state).drop("party")
    num_tasks = task_count(spark, members.count(), _REQUESTS_PER_TASK)
    schema = groups.schema

    def join_packs(groups_df: DataFrame, level: int) -> DataFrame:
        with checkpoint_settings(spark):
            packs = LookupTable.of(
                manifest.packs.filter(F.col("level") == level).drop("level")
            )
            return packs.joined_to(
                materialize(groups_df.repartition(num_tasks)),
                ["digest"],
                "left",
                rows_per_task=200,
            )

    levels = sorted(manifest.pack_levels, reverse=True) or [0]
    for start_level, end_level in pairwise(levels):
        groups = join_packs(groups, start_level).mapInArrow(
            partial(
                _descend_to_groups, _plan_descent(manifest, start_level, end_level)
            ),
            schema,
        )
    proof_ddl = "leaf string, subroot string, proof array<string>, folded_root string"
    proofs = join_packs(groups, levels[-1]).mapInArrow(
        partial(_descend_to_proofs, _plan_descent(manifest, levels[-1], 0)),
        f"{members.select('request').schema.toDDL()}, {proof_ddl}",
    )
    return proofs.select(
        "request", "leaf", "subroot", root.alias("root"), "proof", "folded_root"
    )


def fold_proof(leaf: str, proof: Sequence[str]) -> str:
    """Recompute the root from a leaf digest and its proof. This is all a recipient needs to verify a document."""
    node = leaf
    for segment in proof:
        node = hashlib.sha256(
            segment.replace(PATH_PLACEHOLDER, node).encode()
        ).hexdigest()
    return node


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check whether each row of ``docs`` is an unmodified copy of a row that the manifest was built from.

    Returns one row per input row: ``doc_id``; the manifest's ``leaf``, ``subroot``, ``root`` and ``proof`` for that id;
    ``folded_root``, recomputed from the row's current content; and ``verified``, true if that equals the root.

    If several leaves share the row's id (including null), the row is checked against a leaf with the same digest,
    falling back to the first. A row with an unknown id is not verified and has nulls in the remaining columns. Extra
    columns are ignored, and empty input gives an empty result. Texts are hashed whole and never shuffled.
    """
    require_columns(
        docs.columns, ["doc_id", *manifest.fields], "The table of documents"
    )
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias("key")
    position = F.struct(*_POSITION_FIELDS)
    doc_digests, _ = checkpoint_and_count(
        docs.select(join_key, leaf_digest(manifest.fields).alias("leaf"))
    )
    id_positions = manifest.leaves.groupBy(join_key).agg(
        F.min(position).alias("place"), (F.count("*") - 1).alias("further")
    )
    id_positions, num_duplicates = checkpoint_and_count(
        limit_partitions(id_positions, manifest.size), F.col("further")
    )
    doc_positions, _ = checkpoint_and_count(
        lookup_join(doc_digests, id_positions.drop("further"), ["key"], "left")
    )
    if num_duplicates:
        digest_positions = manifest.leaves.groupBy(join_key, "leaf").agg(
            F.min(position).alias("own_place")
        )
        matched = lookup_join(doc_positions, digest_positions, ["key", "leaf"], "left")
        doc_positions, _ = checkpoint_and_count(
            matched.withColumn("place", F.coalesce("own_place", "place"))
        )

    proofs = generate_proofs(
        manifest,
        doc_positions.filter("place IS NOT NULL").select(
            "key.doc_id", "leaf", "place.*"
        ),
    )
    known_docs = proofs.select("request.doc_id", "*").drop("request")
    all_docs = known_docs.unionByName(
        doc_positions.filter("place IS NULL").select("key.doc_id"),
        allowMissingColumns=True,
    )
    return all_docs.withColumn(
        "verified", F.expr("coalesce(folded_root = root, false)")
    )


def _plan_descent(
    manifest: Manifest, start_level: int, end_level: int
) -> list[_DescentStep]:
    def build_step(level: int) -> _DescentStep:
        if level > manifest.source_levels:
            return _DescentStep(
                "tree",
                manifest.arity ** (level - manifest.source_levels - 1),
                manifest.arity,
                0,
            )
        return _DescentStep(
            "rank", manifest.arity ** (level - 1), manifest.arity, level
        )

    return list(map(build_step, range(start_level, end_level, -1)))


def _descend(
    steps: Sequence[_DescentStep], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, list[_RequestGroup]]]:
    """For each input request group, yield its sorted members and the subgroups they split into after ``steps``."""
    for row in blocks(batches, 1):
        members = pa.RecordBatch.from_struct_array(row["members"].flatten())
        members = members.sort_by([("tree", "ascending"), ("rank", "ascending")])
        (state,) = row.drop_columns("members").to_pylist()
        children_by_digest = {
            record["digest"]: record["children"]
            for record in state.pop("records") or ()
        }
        groups = [
            _RequestGroup(**state, places=members.select(_POSITION_FIELDS).to_pylist())
        ]
        for step in steps:
            groups = [
                subgroup
                for group in groups
                for subgroup in _descend_one_level(group, step, children_by_digest)
            ]
        yield members.to_struct_array(), groups


def _descend_one_level(
    group: _RequestGroup,
    step: _DescentStep,
    children_by_digest: Mapping[str, list[str]],
) -> Iterator[_RequestGroup]:
    if group.places[0]["height"] < step.height:
        yield group
        return
    if not (children := children_by_digest.get(group.digest)):
        raise LookupError(f"The manifest lacks the record of {group.digest}.")
    for child_index, positions in groupby(
        group.places, lambda position: position[step.field] // step.weight % step.arity
    ):
        segment = "".join(
            [*children[:child_index], PATH_PLACEHOLDER, *children[child_index + 1 :]]
        )
        subroot = children[child_index] if step.field == "tree" else group.subroot
        yield _RequestGroup(
            children[child_index], subroot, [*group.path, segment], list(positions)
        )


def _descend_to_groups(
    steps: Sequence[_DescentStep], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, groups in _descend(steps, batches):
        digests, subroots, paths, positions = zip(*groups, strict=True)
        group_members = to_list_array(
            members, counts_to_bounds(list(map(len, positions)))
        )
        paths = pa.array(paths, pa.list_(pa.string()))
        yield pa.record_batch(
            {
                "members": group_members,
                "digest": digests,
                "subroot": subroots,
                "path": paths,
            }
        )


def _descend_to_proofs(
    steps: Sequence[_DescentStep], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, groups in _descend(steps, batches):
        proof_rows = [
            (group.digest, group.subroot, group.path[::-1])
            for group in groups
            for _ in group.places
        ]
        (leaves, subroots, proofs), requests = zip(
            *proof_rows, strict=True
        ), members.field("request")
        folded_roots = list(map(fold_proof, requests.field("leaf").to_pylist(), proofs))
        columns = [
            requests,
            leaves,
            subroots,
            pa.array(proofs, pa.list_(pa.string())),
            folded_roots,
        ]
        yield pa.record_batch(
            columns, ["request", "leaf", "subroot", "proof", "folded_root"]
        )
