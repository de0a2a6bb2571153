"""Distance-weighted centroid initialisation over all points (k-means||; Bahmani et al., 2012).

A few passes sample candidate centres (*landmarks*), choosing each point with probability proportional to its squared
distance from the nearest existing landmark. An outlier is therefore almost certain to be sampled, whatever the size
of the dataset. A final pass computes the count and mean of the points nearest to each landmark, and the initial
centres of each k-means run are chosen from these weighted means.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.errors import InvalidDataError
from segmentry.operators.common.matrices import (
    blocks,
    squared_distances,
    sum_over_blocks,
    to_matrix,
)
from segmentry.operators.common.sampling import ticket

_DRAWING_PASSES, _DRAWS_PER_PASS = 4, 256
# Vectors equal to this many decimals differ only by floating-point error and cannot seed different clusters.
_DISTINCT_DECIMALS = 6


class Landmarks(NamedTuple):
    """Distinct candidate centres, with the count and mean of the points nearest to each."""

    vectors: np.ndarray
    sizes: np.ndarray
    means: np.ndarray

    def seeds(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Reduce the landmarks to ``k`` centres with weighted k-means, ordered independently of initialisation."""
        centres = self._spread(k, rng)
        weighted_sums = self.means * self.sizes[:, None]
        inertia = np.inf
        while True:
            sq_distances = squared_distances(self.means, centres)
            membership = sq_distances.argmin(axis=1) == np.arange(k)[:, None]
            previous_inertia = inertia
            inertia = sq_distances.min(axis=1) @ self.sizes
            if inertia >= previous_inertia or not membership.any(axis=1).all():
                return centres[np.argsort(membership.argmax(axis=1))]
            centres = membership @ weighted_sums / (membership @ self.sizes)[:, None]

    def _spread(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Pick ``k`` initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

        Each step samples a few distance-weighted candidates and keeps the one that minimises inertia.
        """
        _, sizes, means = self
        seed_indices = [rng.choice(len(means), p=sizes / sizes.sum())]
        min_sq_dist = np.square(means - means[seed_indices[0]]).sum(axis=1)
        while len(seed_indices) < k:
            candidates = rng.choice(
                len(means),
                size=2 + int(math.log(k)),
                p=sizes * min_sq_dist / (sizes @ min_sq_dist),
            )
            inertias = (
                np.minimum(min_sq_dist, squared_distances(means[candidates], means))
                @ sizes
            )
            seed_indices.append(candidates[inertias.round(_DISTINCT_DECIMALS).argmin()])
            min_sq_dist = np.minimum(
                min_sq_dist, np.square(means - means[seed_indices[-1]]).sum(axis=1)
            )
        return means[seed_indices]


def find_landmarks(points: DataFrame, min_distinct: int, seed: int) -> Landmarks:
    """Sample at least ``min_distinct`` landmarks from ``points`` (``user_id``, ``vector``).

    Sampling is based on a hash of ``user_id``, so it is independent of partitioning and row order.
    Raises :class:`InvalidDataError` if there are too few distinct vectors.
    """
    vectors = _sample_distant_vectors(points, None, seed)
    for num_passes in count(1):
        if vectors is None or (
            num_passes >= _DRAWING_PASSES and len(vectors) >= min_distinct
        ):
            break
        new_vectors = _sample_distant_vectors(points, vectors, seed + num_passes)
        if new_vectors is None:
            break
        vectors = np.concatenate([vectors, new_vectors])
    if (
        vectors is None
        or len((landmarks := _compute_landmark_weights(points, vectors)).sizes)
        < min_distinct
    ):
        raise InvalidDataError(
            f"Clustering needs at least {min_distinct} learners with an age and distinct features."
        )
    return landmarks


def _sample_distant_vectors(
    points: DataFrame, landmarks: np.ndarray | None, seed: int
) -> np.ndarray | None:
    """Sample vectors weighted by squared distance to the nearest landmark, or uniformly without landmarks.

    Each point's sort key is an exponential variate divided by its weight, and the smallest keys are selected.
    Returns None if no point can be sampled.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest_keys = np.full(_DRAWS_PER_PASS, np.inf)
        for block in blocks(batches):
            vectors = to_matrix(block["vector"]).round(_DISTINCT_DECIMALS)
            keys = block["time"].to_numpy()
            if landmarks is not None:
                min_sq_dist = np.square(
                    vectors
                    - landmarks[squared_distances(vectors, landmarks).argmin(axis=1)]
                ).sum(axis=1)
                keys = np.divide(
                    keys,
                    min_sq_dist,
                    out=np.full(len(min_sq_dist), np.inf),
                    where=min_sq_dist > 0,
                )
            is_candidate = keys < smallest_keys[-1]
            smallest_keys = np.sort(
                np.concatenate([smallest_keys, keys[is_candidate]])
            )[:_DRAWS_PER_PASS]
            yield pa.record_batch({"time": keys, "vector": block["vector"]}).filter(
                is_candidate
            )

    keyed_df = points.select(
        (-F.log1p(-ticket("user_id", seed))).alias("time"), "vector"
    )
    sampled_rows = (
        keyed_df.mapInArrow(sample_partition, keyed_df.schema)
        .orderBy("time")
        .limit(_DRAWS_PER_PASS)
        .collect()
    )
    return (
        np.unique(
            np.round([row.vector for row in sampled_rows], _DISTINCT_DECIMALS), axis=0
        )
        if sampled_rows
        else None
    )


def _compute_landmark_weights(points: DataFrame, landmarks: np.ndarray) -> Landmarks:
    shape = (len(landmarks), 1 + landmarks.shape[1])

    def sum_block(block: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(block["vector"])
        sums = np.zeros(shape)
        np.add.at(
            sums,
            squared_distances(vectors, landmarks).argmin(axis=1),
            np.insert(vectors, 0, 1.0, axis=1),
        )
        return sums

    sums = sum_over_blocks(points, sum_block, shape, columns=["vector"])
    has_points = sums[:, 0] > 0
    return Landmarks(
        landmarks[has_points],
        sums[has_points, 0],
        sums[has_points, 1:] / sums[has_points, :1],
    )
