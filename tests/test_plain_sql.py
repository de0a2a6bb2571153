"""Test that every job with a reference SQL query returns exactly the same result as that query."""

import pytest

from segmentry.jobs import all_jobs
from segmentry.plain_sql import jobs_with_sql
from tests import made_up
from tests.comparing import assert_same_table, run_reference_sql


def assert_matches_reference_sql(spark, data_dir, job_name):
    assert_same_table(
        all_jobs()[job_name](spark, data_dir), run_reference_sql(data_dir, job_name)
    )


@pytest.mark.parametrize("name", jobs_with_sql())
def test_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_matches_reference_sql(spark, odd_dir, name)


def test_profile_means_are_rounded_to_two_decimals(spark, odd_dir):
    segment_names = run_reference_sql(odd_dir, "segment_names").to_pandas()[
        ["cluster_id", "segment_name"]
    ]
    exact_means = (
        run_reference_sql(odd_dir, "cluster_means")
        .to_pandas()
        .merge(segment_names)
        .set_index("segment_name")
    )
    summary = (
        all_jobs()["segment_profile_summary"](spark, odd_dir)
        .toPandas()
        .set_index("segment_name")
    )
    assert sorted(summary.index) == sorted(exact_means.index)
    assert summary.equals(summary.round(2))
    unrounded = exact_means.loc[summary.index, summary.columns].to_numpy()
    assert summary.to_numpy() == pytest.approx(unrounded, abs=0.005001, nan_ok=True)


@pytest.mark.parametrize(
    "name",
    [
        "learner_features",
        "recommend_all_learners",
        "recommend_on_request",
        "learner_search",
        "ingest_learner_files",
        "merge_new_enrollments",
        "segment_profile_summary",
        "segment_campaign_offers",
    ],
)
def test_matches_sql_on_sample_data(spark, small_dir, name):
    assert_matches_reference_sql(spark, small_dir, name)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "learner_features",
        "recommend_on_request",
        "learner_profile_cards",
        "enrollment_history",
        "export_sorted_enrollments",
        "segment_feature_summary",
        "peer_groups",
        "blend_weight_comparison",
        "merge_new_enrollments",
        "upsert_learners",
        "cross_category_bundles",
        "stream_request_conversions",
    ],
)
def test_matches_sql_with_broadcast_disabled(spark, odd_dir, name):
    assert_matches_reference_sql(spark, odd_dir, name)


@pytest.mark.parametrize(
    ("emptied", "names"),
    [
        (
            "enrollments",
            [
                "learner_features",
                "dashboard_overview",
                "recommend_all_learners",
                "stream_dashboard_kpis",
            ],
        ),
        (
            "learner_clusters",
            [
                "nearest_centre_assignment",
                "cluster_inertia",
                "recommendation_course_exposure",
            ],
        ),
        (
            "courses",
            ["scaled_features", "candidate_bounds", "rating_histogram_by_type"],
        ),
        (
            "learners",
            [
                "age_summary",
                "age_histogram",
                "feature_correlations",
                "data_quality_audit",
            ],
        ),
    ],
)
def test_matches_sql_with_empty_table(spark, tmp_path, emptied, names):
    data_dir = made_up.write_tables(
        tmp_path, {**made_up.generate_edge_case_platform(), emptied: []}
    )
    for name in names:
        assert_matches_reference_sql(spark, data_dir, name)
