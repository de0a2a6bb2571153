"""Brute-force NumPy reference implementations of the clustering algorithms, sharing no code with the library."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd

from tests.comparing import run_reference_sql


@cache
def vectors_of(data_dir: str) -> pd.DataFrame:
    """Return the scaled features computed by the reference SQL, indexed and sorted by user id."""
    return (
        run_reference_sql(data_dir, "scaled_features")
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(left - point, axis=1) for point in right], axis=1)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.stack(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def lloyd(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids and the number of iterations."""
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        new_centroids = centroids.copy()
        new_centroids[np.unique(labels)] = compute_centroids(points, labels)
        if np.square(new_centroids - centroids).sum() <= 1e-4:
            return new_centroids, iteration
        centroids = new_centroids
    return centroids, 300


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten k-means++ initializations."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(10):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        inertias.append(
            np.square(
                pairwise_distances(points, lloyd(points, centroids)[0]).min(axis=1)
            ).sum()
        )
    return min(inertias)


@cache
def best_inertia_of(data_dir: str, k: int) -> float:
    return best_inertia(vectors_of(data_dir).to_numpy(), k)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the exact silhouette coefficient of every point."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for index, label in enumerate(labels):
        distance_sums = np.bincount(
            labels, np.linalg.norm(points - points[index], axis=1)
        )
        if sizes[label] > 1:
            intra_distance = distance_sums[label] / (sizes[label] - 1)
            inter_distance = np.delete(distance_sums / sizes, label).min()
            scores[index] = (inter_distance - intra_distance) / (
                max(intra_distance, inter_distance) or 1
            )
    return scores


def principal_components(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two components, signed so the largest loading is positive, and their explained variance ratios."""
    _, singular_values, directions = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    components = np.stack(
        [row * np.sign(row[np.abs(row).argmax()]) for row in directions[:2]]
    )
    return components, singular_values[:2] ** 2 / np.square(singular_values).sum()


def dbscan(
    vectors: pd.DataFrame, radius: float, min_neighbours: int
) -> dict[str, tuple[str, str | None]]:
    """Return each user's point type (core, border or noise) and cluster key. ``vectors`` must be sorted by user id."""
    adjacency = pairwise_distances(vectors.to_numpy(), vectors.to_numpy()) <= radius
    is_core = adjacency.sum(axis=1) >= min_neighbours
    cluster_roots = np.full(len(is_core), -1)
    for start in np.flatnonzero(is_core):
        stack = [start] if cluster_roots[start] < 0 else []
        while stack:
            neighbours = np.flatnonzero(
                adjacency[stack.pop()] & is_core & (cluster_roots < 0)
            )
            cluster_roots[neighbours] = start
            stack.extend(neighbours)

    def classify_point(index: int) -> tuple[str, str | None]:
        reachable_roots = cluster_roots[adjacency[index] & is_core]
        if not len(reachable_roots):
            return "noise", None
        return "core" if is_core[index] else "border", vectors.index[
            reachable_roots.min()
        ]

    return {
        user_id: classify_point(index) for index, user_id in enumerate(vectors.index)
    }
