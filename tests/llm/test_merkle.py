"""Test manifests and inclusion proofs against a pure-Python reference Merkle tree."""

import hashlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from segmentry.errors import MissingInputError
from segmentry.llm.merkle.manifest import Manifest, build_manifest
from segmentry.llm.merkle.proofs import verify_documents, generate_proofs
from tests.llm.made_up import EDGE_CASE_TEXTS, to_multiset, documents
from tests.stopping import stopped_while_writing

METADATA_SCHEMA = "source string, lang string, n_chars bigint"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, source, lang, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the root hash and each input node's proof: its left and right siblings at every level."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for pos, proof in zip(positions, proofs, strict=True):
            group_start = pos - pos % arity
            proof.append(
                "".join(
                    [
                        *nodes[group_start:pos],
                        "*",
                        *nodes[pos + 1 : group_start + arity],
                    ]
                )
            )
        nodes = [
            digest(*nodes[group_start : group_start + arity])
            for group_start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def compute_expected_proofs(rows, arity=3):
    """Return (doc_id, leaf, subroot, root, proof) for every row, in leaf order."""
    sources = sorted(
        {row[2] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    leaves = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(*row))
            for row in rows
            if row[2] == source
        )
        for source in sources
    ]
    trees = [
        build_merkle_tree([leaf for *_, leaf in source_leaves], arity)
        for source_leaves in leaves
    ]
    root, top_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (doc_id, leaf, subroot, root, proof + top_proof)
        for source_leaves, (subroot, proofs), top_proof in zip(
            leaves, trees, top_proofs, strict=True
        )
        for (_, doc_id, leaf), proof in zip(source_leaves, proofs, strict=True)
    ]


def collect_verified_proofs(manifest):
    proofs_df = generate_proofs(manifest, manifest.leaves).select(
        "request.tree", "request.rank", "request.doc_id", "*"
    )
    return [
        row[2:-1]
        for row in sorted(
            proofs_df.filter("folded_root = root").drop("request").collect()
        )
    ]


def make_edge_case_rows():
    source_sizes = {None: 4, "": 1, "big": 800, "ﬁ": 3, "𝒜": 9, "Z": 10, "two": 2}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 200_000,
        *(f"text\n{n}" for n in range(len(sources))),
    ]
    rows = [
        (n * 37 % 1009 - 5, texts[n], source, ["en", None][n % 2], n or None)
        for n, source in enumerate(sources)
    ]
    null_id_rows = [(None, "no id", "Z", None, 5), (None, "none either", "Z", None, 5)]
    return rows + null_id_rows + [(2000, "", "copies", "", 0)] * 28


def test_proofs_match_reference_tree_and_records_are_deduplicated(spark, any_size):
    rows = make_edge_case_rows()
    manifest = build_manifest(documents(spark, rows, METADATA_SCHEMA))
    assert collect_verified_proofs(manifest) == compute_expected_proofs(rows)
    records_df = manifest.packs.select(F.inline("records"))
    assert (
        records_df.filter(
            F.array_contains("children", compute_leaf_hash(*rows[-1]))
        ).count()
        == 2
    )


@pytest.mark.parametrize(("sources", "arity"), [("a", 3), ("aaaaa", 2), ("abcde", 4)])
def test_proofs_for_single_leaf_and_single_source_trees(spark, sources, arity):
    rows = [(n, "text", source, "en", 4) for n, source in enumerate(sources)]
    assert collect_verified_proofs(
        build_manifest(documents(spark, rows, METADATA_SCHEMA), arity=arity)
    ) == compute_expected_proofs(rows, arity)


def test_persisted_manifest_verifies_only_unchanged_rows(spark, tmp_path):
    rows = [(n, f"text {n}", "ab"[n % 2], "en", None) for n in range(9)]
    rows += [(3, "twin", "c", "en", 4), (None, "", None, None, 0), rows[0]]
    with pytest.raises(MissingInputError):
        Manifest.load(spark, str(tmp_path))
    build_manifest(documents(spark, rows, METADATA_SCHEMA), str(tmp_path))
    with stopped_while_writing("runs/2"):
        build_manifest(documents(spark, rows[:1], METADATA_SCHEMA), str(tmp_path))

    # Synthetic rows, deliberately altered so that they fail verification.
    tampered_rows = [
        (1, "text  1", "b", "en", None),
        (2, "text 2", "b", "en", None),
        (None, None, None, None, 0),
    ]
    tampered_rows += [(77, "unknown", "a", "en", 7)]
    manifest = Manifest.load(spark, str(tmp_path))
    result_df = verify_documents(
        manifest, documents(spark, rows + tampered_rows, METADATA_SCHEMA)
    )
    assert to_multiset(result_df, "doc_id", "verified") == Counter(
        (row[0], row in rows) for row in rows + tampered_rows
    )
    with pytest.raises(PythonException, match="lacks the record"):
        collect_verified_proofs(
            replace(manifest, packs=manifest.packs.filter("level > 2"))
        )


def test_empty_corpus_has_no_root_and_fails_verification(spark):
    manifest = build_manifest(documents(spark, [], METADATA_SCHEMA))
    result_df = verify_documents(
        manifest, documents(spark, [(1, "a", "b", "c", 1)], METADATA_SCHEMA)
    )
    assert manifest.root is None and result_df.collect() == [
        (1, None, None, None, None, None, False)
    ]
