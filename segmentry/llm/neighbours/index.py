"""An inverted file (IVF) index that stores each list as size-bounded cells of rotated column blocks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.common.arrays import counts_to_bounds, mix64
from segmentry.llm.common.steps import checkpoint_and_count, select_typed_columns
from segmentry.llm.neighbours.scan import VectorBatch
from segmentry.operators.common.matrices import BLOCK_ROWS, squared_distances, to_matrix
from segmentry.operators.common.sampling import draw

_CELLS_SCHEMA = "cell bigint, ids array<bigint>, original binary, blocks array<binary>"
_SAMPLED_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 10
_CELLS_PER_TASK = 32


class IndexLayout(NamedTuple):
    """Index metadata: the rotation matrix, and the centroid and cell id range of each inverted list."""

    rotation: np.ndarray
    centroids: np.ndarray
    cell_bounds: np.ndarray

    def probe_order(self, queries: np.ndarray) -> np.ndarray:
        """Return the list ids for each query, sorted by descending inner product with their centroids."""
        return np.argsort(-queries @ self.centroids.T, axis=1, kind="stable")


@dataclass(frozen=True)
class VectorIndex:
    """The stored cells and their layout. The layout is no larger than the sample it was fitted on."""

    cells: DataFrame
    layout: IndexLayout


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector.

    Rows are deduplicated by id, keeping the maximum embedding.
    """
    typed_df = select_typed_columns(
        vectors, "The vectors", vec_id="bigint", embedding="array<double>"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame,
    *,
    sample_rows: int = 20_000,
    cell_rows: int = 2048,
    seed: int = 0,
) -> VectorIndex | None:
    """Build an index over the valid vectors of the most common dimension, or return None if there are none.

    See :func:`select_valid_vectors` for which vectors are valid. Centroids are fitted with K-Means on at most
    ``sample_rows`` vectors. Each list is hash-partitioned by id into cells of up to roughly ``cell_rows`` vectors, so a
    list skewed by duplicate vectors simply gets more cells.
    """
    valid_df, _ = checkpoint_and_count(select_valid_vectors(vectors))
    mode_row = (
        valid_df.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if not mode_row:
        return None
    dimensions, count = mode_row
    valid_df = valid_df.filter(F.size("embedding") == dimensions)
    rng = np.random.default_rng(seed)
    sample = to_matrix(
        draw(valid_df, "vec_id", sample_rows, seed).toArrow()["embedding"]
    )
    centroids = _fit_centroids(
        sample,
        max(1, min(math.isqrt(count) // 3, len(sample) // _SAMPLED_ROWS_PER_LIST)),
    )
    list_fractions = (
        np.bincount(_nearest_centroids(sample, centroids), minlength=len(centroids)) + 1
    ) / len(sample)
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    cell_bounds = counts_to_bounds(
        np.ceil(list_fractions * count / cell_rows).astype(np.int64)
    )

    @F.arrow_udf("bigint")
    def assign_cell(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        list_ids = _nearest_centroids(to_matrix(embeddings), centroids)
        id_hashes = (mix64(ids.to_numpy().astype(np.uint64)) >> 1).astype(np.int64)
        return pa.array(
            cell_bounds[list_ids] + id_hashes % np.diff(cell_bounds)[list_ids]
        )

    def serialise_cell(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        cell = VectorBatch.rotated(
            rows["vec_id"].to_numpy(), to_matrix(rows["embedding"]), rotation
        )
        record = {
            "ids": cell.ids,
            "original": cell.original.tobytes(),
            "blocks": [b.tobytes() for b in cell.blocks],
        }
        return pa.Table.from_pylist([{"cell": rows["cell"][0].as_py(), **record}])

    assigned_df = valid_df.withColumn("cell", assign_cell("vec_id", "embedding"))
    cells_df, _ = checkpoint_and_count(
        assigned_df.groupBy("cell").applyInArrow(serialise_cell, _CELLS_SCHEMA),
        rows_per_task=_CELLS_PER_TASK,
    )
    return VectorIndex(cells_df, IndexLayout(rotation, centroids, cell_bounds))


def read_cell(batch: pa.RecordBatch, row: int) -> VectorBatch:
    """Deserialise the vectors of the cell stored in the given row."""
    ids = batch["ids"][row].values.to_numpy()
    blocks = [
        np.frombuffer(block.as_py(), np.float32).reshape(len(ids), -1)
        for block in batch["blocks"][row].values
    ]
    return VectorBatch(
        ids, np.frombuffer(batch["original"][row].as_py()).reshape(len(ids), -1), blocks
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, math.ceil(len(points) / BLOCK_ROWS))
    return np.concatenate(
        [squared_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first vectors of a shuffled sample. Empty clusters are dropped."""
    centroids = sample[:num_lists]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels, counts = np.unique(
            _nearest_centroids(sample, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = (
            np.column_stack([np.bincount(labels, column) for column in sample.T])
            / counts[:, None]
        )
    return centroids
