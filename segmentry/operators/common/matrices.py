"""Executor-side NumPy helpers for dense linear algebra, which is slow as column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentry.operators.common.sizing import fits_broadcast

# Rows per matrix product, chosen to keep each distance matrix within a few megabytes.
BLOCK_ROWS = 512
_SLOTS = StructType().add("slot", "long").add("value", "double")
_BYTES_PER_SLOT = 16
PACKED_MATRIX_SCHEMA = StructType().add("width", "long").add("coordinates", "binary")


def blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int = BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into non-empty blocks of at most ``block_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            yield batch.slice(start, block_rows)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def packed(points: DataFrame, block_rows: int) -> DataFrame:
    """Pack the ``vector`` column into ``PACKED_MATRIX_SCHEMA`` rows of up to ``block_rows`` vectors each.

    Spark transfers arrays to Python element by element, but binary values in a single copy. Packing pays off when
    the points are read many times.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_rows):
            yield pack_matrix(to_matrix(block["vector"]))

    return points.select("vector").mapInArrow(pack_blocks, PACKED_MATRIX_SCHEMA)


def pack_matrix(matrix: np.ndarray) -> pa.RecordBatch:
    """Serialize a matrix as a single ``PACKED_MATRIX_SCHEMA`` row."""
    return pa.record_batch(
        {
            "width": [matrix.shape[1]],
            "coordinates": [np.asarray(matrix, float).tobytes()],
        }
    )


def unpack_matrix(row: pa.RecordBatch) -> np.ndarray:
    """Deserialize a matrix from a single ``PACKED_MATRIX_SCHEMA`` row."""
    return np.frombuffer(row["coordinates"][0].as_buffer()).reshape(
        -1, row["width"][0].as_py()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    # |a - b|^2 = -2 a.b + |a|^2 + |b|^2, written as a single matrix product.
    left_terms = np.column_stack(
        [left, np.square(left).sum(axis=1), np.ones(len(left))]
    )
    right_terms = np.column_stack(
        [-2.0 * right, np.ones(len(right)), np.square(right).sum(axis=1)]
    )
    sq_distances = left_terms @ right_terms.T
    return np.maximum(sq_distances, 0.0, out=sq_distances)


def sum_over_blocks(
    df: DataFrame,
    block_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    block_rows: int = BLOCK_ROWS,
    columns: Sequence[str] = ("*",),
) -> np.ndarray:
    """Apply ``block_func`` to each block of the selected columns and sum the resulting arrays of ``shape``.

    Each task computes a partial sum and a shuffle combines them, so only one array is collected. If ``df`` is cached
    and has few enough partitions that all partial sums together are small, the shuffle is skipped, which halves the
    number of jobs per pass.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for block in blocks(batches, block_rows):
            total += block_func(block)
        indices = np.flatnonzero(total)
        yield pa.record_batch({"slot": indices, "value": total.ravel()[indices]})

    sums, num_elements = df.select(*columns).mapInArrow(
        sum_partition, _SLOTS
    ), math.prod(shape)
    num_partitions = df.rdd.getNumPartitions() if df.is_cached else math.inf
    if not fits_broadcast(
        df.sparkSession, num_partitions * num_elements * _BYTES_PER_SLOT
    ):
        sums = sums.groupBy("slot").agg(F.sum("value").alias("value"))
    indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    return np.bincount(indices, values, num_elements).astype(float).reshape(shape)
