"""Tests against hand-computed results for a six-learner example dataset."""

from decimal import Decimal

import pytest

from segmentry.errors import InvalidOptionError
from segmentry.operators.recommending import single_learner
from segmentry.plans.dashboard import explorer, pages, sales
from segmentry.plans.exploration.learners import age_summary
from segmentry.plans.features.learners import categorical_codes, learner_features
from segmentry.plans.recommendations.lists import (
    recommend_all_learners,
    recommend_for_learner,
)
from segmentry.plans.segments.profiles import segment_names
from segmentry.sources.tables import Tables

EXPECTED_RECOMMENDATIONS = {
    "U1": [("I2", 2, 0.8), ("I5", 0, 0.2), ("I4", 0, 0.15)],
    "U2": [("I1", 1, 0.9), ("I3", 1, 0.5), ("I4", 0, 0.3), ("I5", 0, 0.2)],
    "U3": [("I2", 1, 0.8), ("I1", 1, 0.65), ("I5", 0, 0.15), ("I3", 0, 0.0)],
    "U4": [("I5", 0, 0.3), ("I3", 0, 0.0)],
    "U5": [
        ("I2", 2, 0.8),
        ("I1", 1, 0.4),
        ("I3", 1, 0.25),
        ("I4", 0, 0.225),
        ("I5", 0, 0.15),
    ],
}


def group_recommendations_by_user(recommendations_df):
    by_user = {}
    for row in recommendations_df.orderBy("list_rank").collect():
        by_user.setdefault(row.user_id, []).append(
            (row.course_id, row.peer_popularity, row.score)
        )
    return by_user


def collect_sorted_column(df, column):
    return sorted(row[column] for row in df.collect())


def test_learner_features(spark, example_dir):
    features_df = learner_features(spark, example_dir).drop(
        "user_name", "age", "gender"
    )
    assert sorted(map(tuple, features_df.collect())) == [
        ("U1", 2, 2, 50, 100, 3.5, 0.667, 0.25, "Web", "Intermediate", 5.0),
        ("U2", 1, 1, 250, 500, 5.0, 0.333, 1.0, "Data", "Advanced", 30.0),
        ("U3", 1, 1, 2000, 2000, 4.5, 0.333, 1.0, "Cloud", "Advanced", 1.0),
        ("U4", 4, 2, 862.5, 3450, 4.5, 0.667, 0.667, "Data", "Advanced", 1.2),
        ("U5", 0, 0, 0, 0, 0, 0, 0, "None", "None", 0),
        ("U6", 5, 3, 650, 3250, 4.1, 1.0, 0.5, "Data", "Beginner", 2.2),
    ]


def test_recommendations_for_all_learners(spark, example_dir):
    assert (
        group_recommendations_by_user(recommend_all_learners(spark, example_dir))
        == EXPECTED_RECOMMENDATIONS
    )


@pytest.mark.parametrize(
    ("user_id", "expected"),
    [("U2", {"U2": EXPECTED_RECOMMENDATIONS["U2"][:3]}), ("U6", {}), ("U9", {})],
)
def test_recommendations_for_single_learner(spark, example_dir, user_id, expected):
    assert (
        group_recommendations_by_user(
            recommend_for_learner(spark, example_dir, user_id, top_n=3)
        )
        == expected
    )


def test_single_learner_intermediate_steps(spark, example_dir):
    tables = Tables(spark, example_dir)
    assert collect_sorted_column(
        single_learner.segment_peers(tables.clusters, "U1"), "user_id"
    ) == ["U2", "U5"]
    assert (
        collect_sorted_column(
            single_learner.segment_peers(tables.clusters, "U9"), "user_id"
        )
        == []
    )
    assert collect_sorted_column(
        single_learner.peer_purchases(tables.enrollments, tables.clusters, "U1"),
        "course_id",
    ) == ["I2", "I2"]
    candidates_df = single_learner.candidate_courses(
        tables.courses, tables.enrollments, "U4"
    )
    assert collect_sorted_column(candidates_df, "course_id") == ["I3", "I5"]


def test_dashboard_metrics(spark, example_dir, tmp_path):
    assert tuple(
        pages.dashboard_overview(spark, example_dir, str(tmp_path)).first()
    ) == (9450, 630, 6, 6, 5, 15, 3)
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/segment_sizes.parquet"), "learner_count"
    ) == [1, 2, 3]
    assert (
        spark.read.parquet(f"{tmp_path}/recent_enrollments.parquet")
        .filter("row_no = 1")
        .first()
        .user_id
        == "U3"
    )
    demand_df = sales.category_demand(spark, example_dir)
    assert sorted(demand_df.collect()) == [
        ("Cloud", 3, 1),
        ("Data", 7, 3),
        ("Web", 4, 2),
    ]
    revenue_df = sales.monthly_revenue(spark, example_dir).select(
        "year_month", "revenue"
    )
    assert dict(revenue_df.collect()) == {
        "2024-01": 3850,
        "2024-02": 3600,
        "2024-04": 2000,
    }


def test_age_summary(spark, example_dir):
    expected = (6, 32.3333, 9.0921, 20, 26.25, 32.5, 38.75, 44)
    assert tuple(age_summary(spark, example_dir).first()) == pytest.approx(
        expected, abs=1e-4
    )


def test_categorical_codes_follow_lexicographic_order(spark, example_dir):
    codes_df = categorical_codes(spark, example_dir).filter(
        "feature_name = 'preferred_category'"
    )
    assert dict(codes_df.select("feature_value", "code").collect()) == {
        "Cloud": 0,
        "Data": 1,
        "None": 2,
        "Web": 3,
    }


def test_last_segment_name_is_assigned_to_remaining_cluster(spark, example_dir):
    assert dict(
        segment_names(spark, example_dir).select("cluster_id", "segment_name").collect()
    ) == {
        1: "Premium / Career-Focused Learners",
        2: "Explorers (Multi-Category Learners)",
        0: "Deep Specialists",
    }


def test_single_learner_profile_and_history(spark, example_dir):
    profile = explorer.learner_profile(spark, example_dir, "U4").first()
    assert (
        profile.email,
        profile.cluster_id,
        profile.total_courses,
        profile.total_spend,
    ) == ("u4@x.example", 1, 4, 3450)
    columns = ["row_no", "course_id", "course_category", "amount"]
    history_df = explorer.learner_history(spark, example_dir, "U4").select(columns)
    assert history_df.collect() == [
        (1, "I9", None, Decimal(50)),
        (2, "I4", "Cloud", Decimal(3000)),
        (3, "I2", "Data", Decimal(400)),
        (4, "I1", "Data", Decimal(0)),
    ]


@pytest.mark.parametrize(
    ("search_by", "text", "literal", "found"),
    [
        ("Name", "NAME [12]", False, ["U1", "U2"]),
        ("Email", "u3.x", False, ["U3"]),
        ("Email", "u3.x", True, []),
        ("Email", "U3@X.", True, ["U3"]),
        ("UserID", "", False, []),
    ],
)
def test_single_search(spark, example_dir, search_by, text, literal, found):
    assert (
        collect_sorted_column(
            explorer.find_learners(spark, example_dir, search_by, text, literal),
            "user_id",
        )
        == found
    )


@pytest.mark.parametrize(("search_by", "text"), [("Name", "(open"), ("Phone", "1")])
def test_single_search_rejects_invalid_pattern_or_field(
    spark, example_dir, search_by, text
):
    with pytest.raises(InvalidOptionError):
        explorer.find_learners(spark, example_dir, search_by, text)
