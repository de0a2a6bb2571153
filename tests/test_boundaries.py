"""Tie and boundary cases on variations of the six-learner example, with expected values computed by hand without SQL."""

from datetime import date, datetime, timedelta

import pytest

from segmentry.jobs import all_jobs
from tests import made_up
from tests.made_up import make_purchase_row


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the worked example, with optional extra purchases and table overrides."""

    def run_job(job_name, *extra_purchases, **table_overrides):
        tables = {**made_up.make_worked_example(), **table_overrides}
        tables["enrollments"] = [*tables["enrollments"], *extra_purchases]
        result_df = all_jobs()[job_name](spark, made_up.write_tables(tmp_path, tables))
        return [tuple(row) for row in result_df.orderBy(*result_df.columns).collect()]

    return run_job


def test_peer_groups_exclude_self_and_count_unknown_courses(run):
    assert run("peer_groups") == [
        ("U1", 0, 2, 2, 1, 1),
        ("U2", 0, 2, 2, 2, 2),
        ("U3", 1, 1, 4, 4, 3),
        ("U4", 1, 1, 1, 1, 0),
        ("U5", 0, 2, 4, 3, 3),
        ("U6", 2, 0, 0, 0, 0),
    ]


def test_candidate_bounds_exclude_owned_courses(run):
    assert run("candidate_bounds") == [
        ("U1", 3, 1, 0, 2, 4.0, 5.0),
        ("U2", 4, 1, 0, 1, 3.0, 4.5),
        ("U3", 4, 0, 0, 1, 3.0, 5.0),
        ("U4", 2, 0, 0, 0, 3.0, 4.0),
        ("U5", 5, 0, 0, 2, 3.0, 5.0),
        ("U6", 0, 0, None, None, None, None),
    ]


def test_holdout_includes_start_date_and_ignores_repeat_purchases(run):
    # U1's last training purchase ties I5 with I1 in U5's recommendations, so I5 ranks third. I4 ranks second for U1.
    boundary_purchases = [
        ("U1", "I5", "2025-09-30"),
        ("U5", "I5", "2025-10-01"),
        ("U1", "I4", "2025-10-02"),
    ]
    non_targets = [("U2", "I2", "2025-11-01"), ("U5", "I9", "2025-11-01")]
    (row,) = run(
        "recommendation_holdout_evaluation",
        *(
            make_purchase_row(*purchase)
            for purchase in boundary_purchases + non_targets
        ),
    )
    assert row == pytest.approx((0, 2, 2, 1, 0.2, 1, (1 / 3 + 1 / 2) / 2))


def test_blends_break_ties_by_course_id(run):
    # F is recommended only when popularity counts. On rating alone it ties with E, which wins the last slot.
    courses = [
        (course_id, "X", "Paid", "Beginner", max(5 - index, 1))
        for index, course_id in enumerate("ABCDEF")
    ]
    enrollments = [
        make_purchase_row("P", course_id, "2024-01-01") for course_id in "ABCDEFFF"
    ]
    assert run(
        "blend_weight_comparison",
        courses=courses,
        enrollments=enrollments,
        learner_clusters=[("P", 0), ("Q", 0)],
    ) == [
        ("collaborative", 0, 5, 5, 3.0, 0.0, 1.0),
        ("content", 0, 5, 5, 3.0, 0.0, 0.8),
        ("hybrid", 0, 5, 5, 3.0, 0.0, 1.0),
    ]


@pytest.mark.parametrize(
    ("size", "expected"),
    [(3000, [(0, "I1", "I4", 3, 0.001, 3 * 3000 / 16)]), (3001, [])],
)
def test_bundle_requires_two_categories_three_buyers_and_min_support(
    run, size, expected
):
    # Three learners also own I1 and I2, which share a category. Only two own I2 and I4, although one bought I4 twice.
    extra_purchases = [
        make_purchase_row(*purchase, "2024-05-01")
        for purchase in [("U1", "I4"), ("U2", "I1"), ("U4", "I4")]
    ]
    assert (
        run(
            "cross_category_bundles",
            *extra_purchases,
            learner_clusters=[(f"U{n}", 0) for n in range(size)],
        )
        == expected
    )


def test_category_bridges_break_ties_lexicographically(run):
    assert run("category_bridge_recommendations") == [
        ("U1", "Web", "Cloud", 1, "I4"),
        ("U2", "Data", "Cloud", 2, "I4"),
    ]


def test_learner_changes_segment_in_purchase_quarter(run):
    learners = [(user_id, None, 30, "Other", None) for user_id in "AB"]
    enrollments = [
        make_purchase_row(user_id, "I1", "2024-03-31") for user_id in "AB"
    ] + [make_purchase_row("B", "I2", "2024-04-01", 900)] * 2
    clusters = [("A", 0), ("B", 1)]
    assert run(
        "segment_population_drift",
        learners=learners,
        enrollments=enrollments,
        learner_clusters=clusters,
    ) == [
        (date(2024, 3, 31), 0, 2, 1.0, 2, 0),
        (date(2024, 6, 30), 0, 1, 0.5, 0, 0),
        (date(2024, 6, 30), 1, 1, 0.5, 0, 1),
    ]


def test_retention_uses_calendar_quarters(run):
    purchase_dates = [
        ("U1", "2024-03-31"),
        ("U2", "2024-06-30"),
        ("U2", "2024-04-01"),
        ("U1", "2024-10-01"),
    ]
    assert run(
        "segment_cohort_retention",
        *(make_purchase_row(user_id, "I1", day) for user_id, day in purchase_dates),
    ) == [
        (0, date(2024, 1, 1), 0, 2, 2, 1.0),
        (0, date(2024, 1, 1), 1, 1, 2, 0.5),
        (0, date(2024, 1, 1), 3, 1, 2, 0.5),
        (1, date(2024, 1, 1), 0, 1, 1, 1.0),
        (1, date(2024, 4, 1), 0, 1, 1, 1.0),
        (2, date(2024, 1, 1), 0, 1, 1, 1.0),
    ]


def test_null_category_is_distinct_from_subtotal(run):
    rows = [
        (row[0], row[1], *row[4:])
        for row in run("revenue_drilldown")
        if row[0] in (3, 7)
    ]
    assert rows == [
        (3, None, 1, 1, 50, 50),
        (3, "Cloud", 3, 3, 7500, 2500),
        (3, "Data", 7, 4, 1400, 200),
        (3, "Web", 4, 3, 500, 125),
        (7, None, 15, 6, 9450, 630),
    ]


def test_enrollment_gaps_use_distinct_dates(run):
    assert run(
        "enrollment_gaps", *[make_purchase_row("U1", "I2", "2024-01-14")] * 2
    ) == [
        ("U1", 3, 6.5, 6.5, 10, 3),
        ("U2", 2, 30, 30, 30, 30),
        ("U4", 4, 5 / 3, 1, 3, 3),
        ("U6", 5, 2.75, 1, 8, 8),
    ]


def test_conversion_window_includes_start_and_excludes_end(run):
    received_at = datetime(2024, 1, 5, 12)
    week = timedelta(hours=168)
    second = timedelta(seconds=1)
    request_times = [
        ("U2", received_at),
        ("U2", received_at + second),
        ("U2", received_at - week),
        ("U2", received_at - week + second),
    ]
    request_times.append(("U4", received_at - week))
    requests = [
        (n, "recommendations", user_id, 5, requested_at)
        for n, (user_id, requested_at) in enumerate(request_times)
    ]
    assert run(
        "stream_request_conversions",
        dashboard_requests=[*requests * 2, (9, "explorer", "U2", 5, received_at)],
    ) == [
        (0, "U2", 1, 300, received_at),
        (3, "U2", 1, 300, received_at),
        (4, "U4", 3, 3400, datetime(2024, 1, 1, 12)),
    ]
