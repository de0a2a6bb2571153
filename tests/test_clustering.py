"""Check silhouette scores, PCA, hierarchical clustering, nearest neighbours and DBSCAN against brute force."""

import numpy as np
import pandas as pd
import pytest

from segmentry.errors import InvalidDataError
from segmentry.operators.clustering.hierarchy import build_cluster_hierarchy
from segmentry.operators.common.sizing import create_local_df
from segmentry.operators.features import NUMERIC_FEATURES
from segmentry.plans.segments import maps, monitoring
from tests import brute_force
from tests.comparing import assert_same_table, query, run_reference_sql


def create_features_pdf(points):
    return pd.DataFrame(
        points, index=[f"U{n:05}" for n in range(len(points))], dtype=float
    )


def create_points_df(spark, vectors, labels=None):
    rows = zip(
        vectors.index,
        vectors.to_numpy().tolist(),
        labels or [0] * len(vectors),
        strict=True,
    )
    return create_local_df(
        spark, rows, "user_id string, vector array<double>, cluster_id bigint"
    )


@pytest.fixture(scope="module")
def awkward():
    """Return edge-case points: a Gaussian blob, a thin arc, a grid with tied distances, outliers and one-third duplicates."""
    rng = np.random.default_rng(3)
    angles = np.linspace(0, 5, 500)
    point_groups = [
        rng.normal(size=(700, 3)),
        np.column_stack([9 * np.cos(angles), 9 * np.sin(angles), angles]),
        rng.integers(20, 25, size=(300, 3)),
        rng.uniform(-30, 30, size=(100, 3)),
        np.full((800, 3), 0.5),
    ]
    return create_features_pdf(rng.permutation(np.concatenate(point_groups)))


def assert_approximate_nearest_neighbours(vectors, neighbours, k, approx_factor):
    neighbours = neighbours.toArrow().to_pandas().sort_values(["user_id", "peer_rank"])
    assert list(neighbours["user_id"]) == list(vectors.index.repeat(k))
    assert list(neighbours["peer_rank"]) == list(range(1, k + 1)) * len(vectors)
    assert (
        not neighbours.duplicated(["user_id", "peer_id"]).any()
        and (neighbours["user_id"] != neighbours["peer_id"]).all()
    )
    diffs = (
        vectors.loc[neighbours["user_id"]].to_numpy()
        - vectors.loc[neighbours["peer_id"]].to_numpy()
    )
    np.testing.assert_allclose(
        neighbours["distance"], np.linalg.norm(diffs, axis=1), atol=1e-9
    )
    distances = neighbours["distance"].to_numpy().reshape(-1, k)
    exact_kth_distances = np.partition(
        brute_force.pairwise_distances(vectors.to_numpy(), vectors.to_numpy()),
        k,
        axis=1,
    )[:, k]
    assert (np.diff(distances, axis=1) >= 0).all() and (
        distances[:, -1] <= approx_factor * exact_kth_distances + 1e-9
    ).all()


def assert_matches_exact_dbscan(vectors, result_df, min_neighbours):
    rows = result_df.collect()
    (radius,) = {row.radius for row in rows}
    actual = {row.user_id: (row.point_kind, row.cluster_key) for row in rows}
    assert len(rows) == len(vectors) and actual == brute_force.dbscan(
        vectors, radius, min_neighbours
    )
    return np.mean([row.point_kind == "noise" for row in rows])


def test_stored_cluster_silhouettes_match_brute_force(spark, data_dir):
    clusters_pdf = (
        query(data_dir, "FROM learner_clusters").to_pandas().set_index("user_id")
    )
    points = brute_force.vectors_of(data_dir).join(clusters_pdf, how="inner")
    labels = points.pop("cluster_id").to_numpy()
    exact_scores = brute_force.silhouettes(points.to_numpy(), labels)
    rows = monitoring.cluster_silhouette(spark, data_dir).collect()
    assert {row.cluster_id for row in rows} == {None, *labels}
    for row in rows:
        cluster_scores = (
            exact_scores
            if row.cluster_id is None
            else exact_scores[labels == row.cluster_id]
        )
        assert (row.learner_count, row.silhouette) == (
            len(cluster_scores),
            pytest.approx(cluster_scores.mean(), abs=1e-4),
        )


def test_pca_projection_and_explained_variance_match_brute_force(spark, odd_dir):
    vectors = brute_force.vectors_of(odd_dir).iloc[:, : len(NUMERIC_FEATURES)]
    components, expected_ratios = brute_force.principal_components(vectors.to_numpy())
    projection_pdf = (
        maps.pca_projection(spark, odd_dir).toPandas().set_index("user_id").sort_index()
    )
    np.testing.assert_allclose(
        projection_pdf[["pc1", "pc2"]], vectors.to_numpy() @ components.T, atol=1e-8
    )
    segment_names = (
        run_reference_sql(odd_dir, "learner_segments")
        .to_pandas()
        .set_index("user_id")["segment_name"]
    )
    assert list(projection_pdf["segment_name"]) == [
        segment_names.get(user_id) for user_id in vectors.index
    ]

    variance_pdf = maps.pca_explained_variance(spark, odd_dir).toPandas()
    loadings = variance_pdf.pivot(
        index="component", columns="feature_name", values="loading"
    )[list(NUMERIC_FEATURES)]
    np.testing.assert_allclose(loadings, components, atol=1e-8)
    ratios = variance_pdf.groupby("component")[
        ["variance_ratio", "cumulative_ratio"]
    ].first()
    np.testing.assert_allclose(
        ratios, np.column_stack([expected_ratios, expected_ratios.cumsum()])
    )


def test_scatter_sample_is_representative_per_segment_and_deterministic(
    spark, medium_dir, request
):
    population = (
        maps.pca_projection(spark, medium_dir)
        .toPandas()
        .dropna()
        .groupby("segment_name")[["pc1", "pc2"]]
    )
    sample_table = maps.pca_scatter_sample(spark, medium_dir).toArrow()
    sample = sample_table.to_pandas().groupby("segment_name")
    assert sample.size().equals(population.size().clip(upper=500))
    np.testing.assert_allclose(sample["weight"].sum(), population.size())
    assert (
        (sample[["pc1", "pc2"]].mean() - population.mean()).abs()
        <= 0.2 * population.std(ddof=0)
    ).all(axis=None)
    request.getfixturevalue("as_if_large")
    assert_same_table(maps.pca_scatter_sample(spark, medium_dir), sample_table)


def test_hierarchy_requires_at_least_k_distinct_vectors(spark):
    vectors = create_features_pdf([[0], [1], [3], [7], [15], [31]] * 3)
    finest_level_df = build_cluster_hierarchy(
        create_points_df(spark, vectors), range(2, 7)
    ).where("k = 6")
    assert [
        row["count"] for row in finest_level_df.groupBy("cluster_id").count().collect()
    ] == [3] * 6
    with pytest.raises(InvalidDataError):
        build_cluster_hierarchy(
            create_points_df(spark, vectors.clip(upper=15)), range(2, 7)
        )
