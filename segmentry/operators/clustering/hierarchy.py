"""Hierarchical clustering of learners with Ward linkage (Ward, 1963).

Agglomerative clustering of individual learners needs all pairwise distances. As in BIRCH (Zhang et al., 1996), learners
are first summarised into micro-clusters, here around landmarks sampled by distance, and those are merged instead.
Ward's criterion depends only on sizes and means, so it is exact on the micro-clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.clustering.seeding import find_landmarks
from segmentry.operators.common.matrices import BLOCK_ROWS, squared_distances, to_matrix
from segmentry.operators.common.sizing import cached, create_local_df


def build_cluster_hierarchy(
    points: DataFrame, ks: Sequence[int], seed: int = 42
) -> DataFrame:
    """Return one row per point and K. Going from K to K + 1 splits one cluster; the rest keep their points and ids."""
    with cached(points.select("user_id", "vector")) as vectors:
        landmarks, sizes, means = find_landmarks(vectors, max(ks), seed)
    labels = ward_labels(means, sizes, max(ks))
    rows = [
        (leaf, k, cluster_id) for k in ks for leaf, cluster_id in enumerate(labels[k])
    ]
    tree = create_local_df(
        points.sparkSession, rows, "leaf bigint, k int, cluster_id bigint"
    )

    # With this many landmarks, one matrix product per block is faster than one column expression per landmark.
    @F.arrow_udf("bigint")
    def find_nearest_landmark(vectors: pa.Array) -> pa.Array:
        blocks = np.split(
            to_matrix(vectors), range(BLOCK_ROWS, len(vectors), BLOCK_ROWS)
        )
        return pa.array(
            np.concatenate(
                [squared_distances(block, landmarks).argmin(axis=1) for block in blocks]
            )
        )

    leaves = points.select("user_id", find_nearest_landmark("vector").alias("leaf"))
    return leaves.join(F.broadcast(tree), "leaf", "left").select(
        "user_id", "k", "cluster_id"
    )


def ward_labels(
    means: np.ndarray, sizes: np.ndarray, max_clusters: int
) -> dict[int, np.ndarray]:
    """Return micro-cluster labels for each K up to ``max_clusters``. Each merge minimises the added squared error."""
    means, sizes = means.copy(), sizes.astype(float)
    members = [[leaf] for leaf in range(len(sizes))]
    merge_history = []
    is_merged = np.zeros(len(sizes), bool)

    def compute_merge_costs(cluster: int) -> np.ndarray:
        sse_increase = (
            np.square(means - means[cluster]).sum(axis=1)
            * sizes
            * sizes[cluster]
            / (sizes + sizes[cluster])
        )
        # Round to float32 so that summation-order error in the means does not break ties between equal costs.
        return np.where(
            is_merged | (np.arange(len(sizes)) == cluster), np.inf, sse_increase
        ).astype(np.float32)

    costs = np.stack([compute_merge_costs(cluster) for cluster in range(len(sizes))])
    for _ in range(len(sizes) - 1):
        target, source = sorted(np.unravel_index(costs.argmin(), costs.shape))
        means[target] = np.average(
            means[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target], is_merged[source] = sizes[target] + sizes[source], True
        members[target] = members[target] + members[source]
        merge_history.append(members[source])
        costs[source] = costs[:, source] = np.inf
        costs[target] = costs[:, target] = compute_merge_costs(target)

    labels = {1: np.zeros(len(sizes), dtype=int)}
    for new_id in range(1, max_clusters):
        labels[new_id + 1] = labels[new_id].copy()
        labels[new_id + 1][merge_history[-new_id]] = new_id
    return labels
