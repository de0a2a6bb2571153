"""Test the adaptive cell scan and nearest-neighbour search against brute force."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentry.llm import queries
from segmentry.llm.neighbours.index import build_index
from segmentry.llm.neighbours.scan import VectorBatch, scan_cell
from segmentry.llm.neighbours.search import nearest_neighbours
from segmentry.operators.common.sizing import create_local_df
from tests.llm.made_up import to_multiset


def create_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).withColumn("cell", F.lit("mine"))


def validate_and_compute_recall(
    result_df, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate the ranks, scores and ordering of each query's results, then return recall@k."""
    results_by_query = result_df.toPandas().sort_values("rank").groupby("query_id")
    true_positives = 0
    assert list(results_by_query.groups) == list(query_ids)
    for query_id, rows in results_by_query:
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        exact_ranking = [n for n in np.argsort(-scores, kind="stable") if n != query_id]
        retrieved_ids = rows["vec_id"].tolist()
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows["score"].tolist() == scores[retrieved_ids].tolist()
        )
        assert retrieved_ids == [n for n in exact_ranking if n in retrieved_ids]
        true_positives += len(set(retrieved_ids) & set(exact_ranking[:k]))
    return true_positives / (k * len(query_ids))


def test_scan_prunes_most_candidates_with_high_recall():
    rng = np.random.default_rng(0)
    vectors, (rotation, _) = rng.normal(size=(4050, 72)), np.linalg.qr(
        rng.normal(size=(72, 72))
    )
    query_batch, cell = (
        VectorBatch.rotated(ids, vectors[ids], rotation)
        for ids in np.split(np.arange(4050), [50])
    )
    hits, num_scored = scan_cell(
        query_batch, cell, np.full(50, -np.inf), k=10, deviations=3
    )
    ground_truth = (
        50 + np.argsort(-query_batch.original @ cell.original.T, axis=1)[:, :10]
    )
    assert (hits.vec_id[:, None] == ground_truth[hits.query]).any(
        axis=1
    ).sum() >= 0.98 * 500
    assert num_scored < 0.05 * 50 * 4000


def test_recall_with_varying_norms_and_duplicate_vectors(spark, any_size):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 40)) * rng.lognormal(0, 0.5, size=(3000, 1))
    vectors[::3] = vectors[0]
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(df, sample_rows=1000, cell_rows=200)
    cell_sizes = [row[0] for row in index.cells.select(F.size("ids")).collect()]
    assert sum(cell_sizes) == 3000 and max(cell_sizes) < 320
    assert (
        validate_and_compute_recall(
            nearest_neighbours(index, df.where("vec_id % 8 = 0")),
            vectors,
            range(0, 3000, 8),
            20,
        )
        > 0.93
    )


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    df = create_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    result_df = nearest_neighbours(
        build_index(df), df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert to_multiset(result_df) == Counter(
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    )


@pytest.mark.parametrize(("indexed", "asking"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_for_empty_inputs_or_self_match(spark, indexed, asking):
    df = create_embeddings_df(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(build_index(df.limit(indexed)), df.limit(asking)).count()
        == 0
    )


def test_recall_on_sample_embeddings(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, medium_dir),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        > 0.93
    )
