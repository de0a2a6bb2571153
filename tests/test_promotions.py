"""Test that promotions reuse the recommender's intermediate data and match results computed from raw enrollments."""

import pytest

from segmentry.operators.common.sizing import materialize
from segmentry.operators.recommending import promotions
from segmentry.operators.recommending.tastes import with_preferences
from segmentry.plans.recommendations.promotions import segment_campaign_offers
from segmentry.sources.tables import Tables
from tests import made_up
from tests.comparing import assert_same_table, run_reference_sql


def test_campaign_bundles_and_bridges_scan_enrollments_once(
    spark, odd_dir, monkeypatch
):
    reads_enrollments = []

    def spy_materialize(df):
        reads_enrollments.append(
            any("enrollments.parquet" in file for file in df.inputFiles())
        )
        return materialize(df)

    monkeypatch.setattr(promotions, "materialize", spy_materialize)
    monkeypatch.setattr(promotions, "as_lookup", spy_materialize)
    assert_same_table(
        segment_campaign_offers(spark, odd_dir),
        run_reference_sql(odd_dir, "segment_campaign_offers"),
    )
    assert sum(reads_enrollments) == 1


@pytest.mark.parametrize("is_log_empty", [False, True])
def test_bundles_and_bridges_from_owned_courses_match_enrollments_with_nulls_and_duplicate_ids(
    spark, tmp_path, is_log_empty
):
    edge_cases = made_up.generate_edge_case_platform()
    dataset = {
        name: edge_cases[name] + edge_cases[name][::3]
        for name in ("learners", "courses", "learner_clusters", "enrollments")
    }
    dataset["learner_clusters"].append((None, 0))
    if is_log_empty:
        dataset["enrollments"] = []
    tables = Tables(spark, made_up.write_tables(tmp_path, dataset))
    enrollments_df = tables.enrollments
    courses_df = tables.courses
    clusters_df = tables.clusters
    members_df = materialize(with_preferences(clusters_df, enrollments_df, courses_df))

    bundles = promotions.course_bundles(
        enrollments_df, courses_df, clusters_df
    ).toArrow()
    assert_same_table(
        promotions.course_bundles(
            enrollments_df,
            courses_df,
            clusters_df,
            held=promotions.explode_owned_courses(members_df),
        ),
        bundles,
    )
    bridges = promotions.recommend_cross_category_courses(
        tables.learners, courses_df, enrollments_df, clusters_df
    ).toArrow()
    owned_df = promotions.explode_owned_courses(members_df.dropDuplicates(["user_id"]))
    assert_same_table(
        promotions.recommend_cross_category_courses(
            tables.learners, courses_df, enrollments_df, clusters_df, owned_df
        ),
        bridges,
    )
    assert (bundles.num_rows == 0) == (bridges.num_rows == 0) == is_log_empty
