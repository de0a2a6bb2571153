"""Collaborative filtering using a truncated SVD of the learner-by-course purchase matrix.

The matrix is normalised by each learner's and each course's purchase count, so that neither team accounts nor
very popular courses dominate the leading singular vectors (Shen et al., 2021). A learner's scores are their row of
the matrix, projected onto these latent factors.

The singular vectors are computed by subspace iteration (Halko et al., 2011): a few passes over the learners'
baskets, each of which sums a catalogue-sized matrix. Baskets are never regrouped by course, whereas MLlib's ALS
would collect all buyers of the most popular course in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.common.matrices import blocks, sum_over_blocks
from segmentry.operators.common.sizing import (
    collect_bounded,
    materialize,
    create_local_df,
)

_LIST_SCHEMA = "user_id string, list_rank int, course_id string, score double"
_OVERSAMPLING_COMPONENTS = 8
_PASS_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class SvdSettings:
    """More ``directions`` (latent factors) give more personalised lists; more ``passes`` give a more accurate SVD."""

    directions: int = 24
    passes: int = 5
    seed: int = 42


DEFAULT_SETTINGS = SvdSettings()


def recommend(
    interactions_df: DataFrame, top_n: int, settings: SvdSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit on distinct (``user_id``, ``course_id``) pairs and return each user's top N unpurchased courses."""
    spark = interactions_df.sparkSession
    buyer_counts = dict(
        sorted(
            collect_bounded(
                interactions_df.groupBy("course_id").count(), "sold courses"
            )
        )
    )
    if not buyer_counts:
        return create_local_df(spark, [], _LIST_SCHEMA)
    item_index_df = create_local_df(
        spark, enumerate(buyer_counts), "item int, course_id string"
    )
    indexed_df = interactions_df.join(
        F.broadcast(item_index_df), "course_id"
    ).repartition("user_id")
    baskets_df = materialize(
        indexed_df.groupBy("user_id").agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )
    )

    item_weights = np.array(list(buyer_counts.values()), dtype=float) ** -0.5
    singular_vectors = _compute_singular_vectors(baskets_df, item_weights, settings)
    broadcast_model = spark.sparkContext.broadcast(
        (
            list(buyer_counts),
            singular_vectors * item_weights,
            singular_vectors / item_weights,
        )
    )

    def recommend_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        course_ids, projection_matrix, scoring_matrix = broadcast_model.value
        catalogue = pa.array(course_ids)
        for block in blocks(batches):
            user_indices, item_indices = _entries(block)
            scores = (
                _scatter_add(
                    user_indices, projection_matrix, item_indices, block.num_rows
                ).T
                @ scoring_matrix
            ).round(6)
            scores[user_indices, item_indices] = -np.inf
            yield from _top_n_course_batches(block["user_id"], scores, catalogue, top_n)

    return baskets_df.mapInArrow(recommend_partition, _LIST_SCHEMA)


def _compute_singular_vectors(
    baskets_df: DataFrame, item_weights: np.ndarray, settings: SvdSettings
) -> np.ndarray:
    """Return the leading right singular vectors of the normalised matrix, one per row."""
    sketch = np.random.default_rng(settings.seed).normal(
        size=(settings.directions + _OVERSAMPLING_COMPONENTS, len(item_weights))
    )
    for _ in range(settings.passes):
        basis = np.linalg.qr(sketch.T)[0].T
        multiply_block = partial(_multiply_by_gram_matrix, basis=basis * item_weights)
        sketch = (
            sum_over_blocks(
                baskets_df.select("items"),
                multiply_block,
                basis.shape,
                _PASS_BLOCK_ROWS,
            )
            * item_weights
        )
    eigenvalues, eigenvectors = np.linalg.eigh(sketch @ basis.T)
    # With few learners the matrix is rank-deficient, so drop components that are only floating-point noise.
    return (eigenvectors.T @ basis)[eigenvalues > 1e-9][-settings.directions :]


def _multiply_by_gram_matrix(block: pa.RecordBatch, basis: np.ndarray) -> np.ndarray:
    """Average each basis vector over every learner's courses, then sum those averages per course."""
    user_indices, item_indices = _entries(block)
    user_means = _scatter_add(
        user_indices, basis, item_indices, block.num_rows
    ) / np.bincount(user_indices)
    return _scatter_add(item_indices, user_means, user_indices, basis.shape[1])


def _entries(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and item indices (COO coordinates) of every purchase in a block of baskets."""
    lengths = pc.list_value_length(block["items"]).to_numpy()
    return (
        np.repeat(np.arange(block.num_rows), lengths),
        pc.list_flatten(block["items"]).to_numpy(),
    )


def _scatter_add(
    target_indices: np.ndarray,
    matrix: np.ndarray,
    source_indices: np.ndarray,
    num_columns: int,
) -> np.ndarray:
    """Multiply by a sparse binary matrix, adding each source column of ``matrix`` to its target column."""
    return np.stack(
        [
            np.bincount(target_indices, row[source_indices], num_columns)
            for row in matrix
        ]
    )


def _top_n_course_batches(
    user_ids: pa.Array, scores: np.ndarray, catalogue: pa.Array, top_n: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per list rank. Courses are sorted by id, so ``argmax`` breaks ties by the lowest id."""
    user_indices = np.arange(len(scores))
    for list_rank in range(1, min(top_n, len(catalogue)) + 1):
        best_items = scores.argmax(axis=1)
        columns = {
            "user_id": user_ids,
            "list_rank": np.full(len(best_items), list_rank, np.int32),
            "course_id": catalogue.take(best_items),
            "score": scores[user_indices, best_items],
        }
        yield pa.record_batch(columns).filter(np.isfinite(columns["score"]))
        scores[user_indices, best_items] = -np.inf
