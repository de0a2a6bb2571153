"""Approximate nearest neighbour search for any number of queries, without broadcasting or collecting either side.

Queries are shuffled in batches to the cells of the inverted lists they probe. A first pass over the highest-ranked
lists gives each query a score threshold (the ``floor`` column): the score of its k-th neighbour so far. The second pass
uses that threshold to prune most candidates in the remaining lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.llm.common.arrays import run_bounds
from segmentry.llm.common.steps import checkpoint_and_count
from segmentry.llm.neighbours.index import VectorIndex, read_cell, select_valid_vectors
from segmentry.llm.neighbours.scan import VectorBatch, scan_cell
from segmentry.operators.common.matrices import blocks, to_matrix
from segmentry.operators.common.sampling import draw
from segmentry.operators.common.sizing import create_local_df, repartition_by_key

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PROBES_SCHEMA = (
    "cells array<bigint>, query_ids array<bigint>, floors array<double>, queries binary"
)
_QUERIES_PER_PROBE = 256
_ROUTING_BATCH_SIZE = 2048


def nearest_neighbours(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.97,
    deviations: float = 3.0,
    calibration_rows: int = 256,
) -> DataFrame:
    """Find the top ``k`` indexed vectors by inner product for each query, excluding the vector with the same id.

    The number of lists to probe is calibrated to the target ``recall`` by a brute-force search on at most
    ``calibration_rows`` queries. A candidate is pruned once its partial distance exceeds the expected threshold by
    ``deviations`` standard deviations. A query with fewer than ``k`` neighbours after the first pass probes all lists.

    Returns ``query_id``, ``rank`` (one-based, ties broken by smaller id), ``vec_id`` and the exact ``score``. Queries
    that are dropped by :func:`select_valid_vectors`, or whose dimension differs from the index's, produce no rows. The
    result is empty if ``index`` is None.
    """
    if k < 1 or not 0 < recall <= 1:
        raise InvalidOptionError(
            "A search needs at least one neighbour and a recall between 0 and 1."
        )
    if index is None:
        return _select_top_k(create_local_df(queries.sparkSession, [], _HITS_SCHEMA), k)
    num_lists, dimensions = index.layout.centroids.shape
    queries, count = checkpoint_and_count(
        select_valid_vectors(queries).filter(F.size("embedding") == dimensions)
    )
    num_probes = (
        calibrate_probe_count(
            index, draw(queries, "vec_id", calibration_rows, seed=0), k, recall
        )
        if count
        else 1
    )
    initial_probes = math.ceil(num_probes / 8)

    first_pass_df = queries.withColumns(
        {"floor": F.lit(-math.inf), "probes": F.lit(initial_probes)}
    )
    initial_hits_df, _ = checkpoint_and_count(
        _select_top_k(_probe_lists(index, first_pass_df, 0, k, deviations), k)
    )
    min_scores_df = initial_hits_df.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    second_pass_df = queries.join(min_scores_df, "vec_id", "left").withColumns(
        {
            "floor": F.coalesce("floor", F.lit(-math.inf)),
            "probes": F.when(F.isnull("floor"), num_lists).otherwise(num_probes),
        }
    )
    return _select_top_k(
        initial_hits_df.drop("rank").unionByName(
            _probe_lists(index, second_pass_df, initial_probes, k, deviations)
        ),
        k,
    )


def calibrate_probe_count(
    index: VectorIndex, sample_df: DataFrame, k: int, recall: float
) -> int:
    """Return the number of lists to probe to reach ``recall``, using brute-force results for a small query sample."""
    table = sample_df.toArrow().sort_by("vec_id")
    layout = index.layout
    query_ids = table["vec_id"].to_numpy()
    queries = to_matrix(table["embedding"])

    def search_exhaustively(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            cell = read_cell(batch, 0)
            scores = queries @ cell.original.T
            top_indices = np.argpartition(-scores, min(k, len(cell.ids) - 1), axis=1)[
                :, : k + 1
            ]
            columns = np.broadcast_arrays(
                query_ids[:, None],
                cell.ids[top_indices],
                np.take_along_axis(scores, top_indices, 1),
                batch["cell"].to_numpy(),
            )
            yield pa.record_batch(
                [column.ravel() for column in columns],
                ["query_id", "vec_id", "score", "cell"],
            )

    hits_df = index.cells.mapInArrow(
        search_exhaustively, f"{_HITS_SCHEMA}, cell bigint"
    ).filter("query_id <> vec_id")
    ground_truth = _select_top_k(hits_df, k).toArrow()
    list_ids = (
        np.searchsorted(
            layout.cell_bounds, ground_truth["cell"].to_numpy(), side="right"
        )
        - 1
    )
    probe_ranks = np.argsort(layout.probe_order(queries), axis=1)[
        np.searchsorted(query_ids, ground_truth["query_id"]), list_ids
    ]
    return (
        int(np.quantile(probe_ranks, recall, method="higher")) + 1
        if len(probe_ranks)
        else 1
    )


def _probe_lists(
    index: VectorIndex, queries: DataFrame, num_skipped: int, k: int, deviations: float
) -> DataFrame:
    """Return the hits from each query's top ``probes`` lists, skipping the first ``num_skipped`` of them.

    Each cell row is sorted directly before its probe rows, so the cell is sent to Python only once and any number of
    probes can be streamed against it.
    """
    layout = index.layout

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, _ROUTING_BATCH_SIZE):
            vectors = to_matrix(batch["embedding"])
            ids = batch["vec_id"].to_numpy()
            min_scores = batch["floor"].to_numpy()
            probe_order = layout.probe_order(vectors)[:, num_skipped:]
            rows, probe_ranks = np.nonzero(
                num_skipped + np.arange(probe_order.shape[1])
                < batch["probes"].to_numpy()[:, None]
            )
            sort_indices = np.argsort(probe_order[rows, probe_ranks], kind="stable")
            rows, list_ids = (
                rows[sort_indices],
                probe_order[rows, probe_ranks][sort_indices],
            )
            bounds = run_bounds(list_ids)
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                cell_ids = np.arange(
                    *layout.cell_bounds[list_ids[start] : list_ids[start] + 2]
                )
                for chunk in np.array_split(
                    rows[start:end], math.ceil((end - start) / _QUERIES_PER_PROBE)
                ):
                    probe = {
                        "query_ids": ids[chunk],
                        "floors": min_scores[chunk],
                        "queries": vectors[chunk].tobytes(),
                    }
                    yield pa.RecordBatch.from_pylist([{"cells": cell_ids, **probe}])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_id, cell = None, None
        for batch in blocks(batches, 1):
            if batch["ids"][0].is_valid:
                cell_id = batch["cell"][0].as_py()
                cell = read_cell(batch, 0)
            elif batch["cell"][0].as_py() == cell_id:
                ids, min_scores = (
                    batch[name][0].values.to_numpy() for name in ("query_ids", "floors")
                )
                vectors = np.frombuffer(batch["queries"][0].as_py()).reshape(
                    len(ids), -1
                )
                hits, _ = scan_cell(
                    VectorBatch.rotated(ids, vectors, layout.rotation),
                    cell,
                    min_scores,
                    k,
                    deviations,
                )
                yield pa.record_batch(
                    {
                        "query_id": ids[hits.query],
                        "vec_id": hits.vec_id,
                        "score": hits.score,
                    }
                )

    probes_df = (
        queries.mapInArrow(route_queries, _PROBES_SCHEMA)
        .withColumn("cell", F.explode("cells"))
        .drop("cells")
    )
    colocated_df = repartition_by_key(
        index.cells.unionByName(probes_df, allowMissingColumns=True), "cell"
    )
    return colocated_df.sortWithinPartitions("cell", F.isnull("ids")).mapInArrow(
        scan_partition, _HITS_SCHEMA
    )


def _select_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), *hits_df.columns[1:]).filter(
        F.col("rank") <= k
    )
