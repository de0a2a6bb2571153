"""Tests for the training jobs, validated against brute-force reference implementations."""

import numpy as np
import pytest
from segmentry.operators.clustering.naming import NAMING_RULES, assign_segment_names
from segmentry.operators.clustering.selection import select_k
from segmentry.plans.files.exports import export_input_tables
from segmentry.plans.recommendations.lists import recommend_all_learners
from segmentry.sources.files import read_csv
from tests import brute_force, made_up
from tests.comparing import query


def to_pandas_by_user(df):
    return df.toArrow().to_pandas().set_index("user_id").sort_index()


def assert_near_optimal_inertia(data_dir, assignments_pdf):
    vectors = brute_force.vectors_of(data_dir)
    assert list(assignments_pdf.index) == list(vectors.index)
    points = vectors.to_numpy()
    labels = assignments_pdf["cluster_id"].to_numpy()
    k = labels.max() + 1
    assert set(labels) == set(range(k))
    assert (
        brute_force.pairwise_distances(
            points, brute_force.compute_centroids(points, labels)
        ).argmin(axis=1)
        == labels
    ).mean() >= 0.99
    assert brute_force.compute_inertia(
        points, labels
    ) <= 1.05 * brute_force.best_inertia_of(data_dir, k)


def with_cluster_labels(data_dir, platform, assignments_df):
    """Write the platform tables with the trained labels as `learner_clusters`, so reference SQL can check downstream results."""
    labels = assignments_df.select("user_id", "cluster_id").distinct().collect()
    return made_up.write_tables(data_dir, {**platform, "learner_clusters": labels})


@pytest.mark.parametrize(
    ("silhouettes", "expected"),
    [({2: 0.9, 3: 0.4, 4: 0.4, 7: 0.8}, 3), ({2: 0.1, 8: 0.2}, 8)],
)
def test_selects_k_from_silhouette_scores(silhouettes, expected):
    assert select_k(silhouettes) == expected


def test_segment_naming_breaks_ties_by_cluster_id():
    means = {
        cluster_id: {rule.feature: 0.3 for rule in NAMING_RULES}
        for cluster_id in (9, 4, 7, 1, 8, 2)
    }
    means[9]["avg_spend"] = 0.1 + 0.2
    expected_names = [rule.segment_name for rule in NAMING_RULES] + [
        f"Balanced Learners (Segment {n})" for n in (1, 2)
    ]
    assert assign_segment_names(means) == dict(
        zip((1, 2, 4, 7, 8, 9), expected_names, strict=True)
    )
