"""Tests that simulated enrollments follow the archetype rules, are sampled uniformly and are valid training input."""

import csv
import math
from collections import Counter

import pandas as pd
import pytest

from segmentry.operators.common.sizing import create_local_df
from segmentry.operators.simulation import simulate_purchases
from segmentry.plans.files.exports import simulate_enrollments
from segmentry.sources.tables import Tables
from tests.comparing import assert_same_table

CATALOGUE_SCHEMA = "course_id string, course_category string, course_type string"
HISTORY_LENGTH_RANGES = {
    "explorer": range(8, 20),
    "specialist": range(4, 10),
    "career_focused": range(2, 6),
}


def simulate_enrollments_pdf(spark, courses, num_learners):
    catalogue_df = create_local_df(spark, courses, CATALOGUE_SCHEMA)
    enrollments_df = simulate_purchases(
        spark.range(num_learners).selectExpr("'U' || id AS user_id"), catalogue_df
    )
    return enrollments_df.join(catalogue_df, "course_id").toArrow().to_pandas()


def assert_proportions(values, proportions):
    counts = Counter(values)
    assert set(counts) == set(proportions)
    for value, proportion in proportions.items():
        expected = len(values) * proportion
        assert abs(counts[value] - expected) < 5 * math.sqrt(expected), value


def assert_uniform(values, choices):
    assert_proportions(values, dict.fromkeys(choices, 1 / len(choices)))


def test_sampling_is_uniform_within_archetype_and_price_constraints(spark):
    categories = ["Data"] * 3 + ["data", "Web", None, ""]
    types = ["Free", "Paid", "Certification", None]
    courses = [(f"C{n}", categories[n % 7], types[n % 4]) for n in range(84)]
    enrollments_pdf = simulate_enrollments_pdf(spark, courses, 20_000)
    assert not enrollments_pdf.duplicated(["user_id", "course_id"]).any()
    archetypes = enrollments_pdf.drop_duplicates(["user_id", "archetype"])["archetype"]
    assert len(archetypes) == 20_000
    assert_proportions(
        archetypes, {"explorer": 0.4, "specialist": 0.35, "career_focused": 0.25}
    )

    by_archetype = dict(list(enrollments_pdf.groupby("archetype")))
    for archetype, lengths in HISTORY_LENGTH_RANGES.items():
        assert_uniform(by_archetype[archetype].groupby("user_id").size(), lengths)
    assert_uniform(
        by_archetype["explorer"]["course_id"], [course[0] for course in courses]
    )
    assert_uniform(
        by_archetype["career_focused"]["course_id"],
        [course[0] for course in courses[2::4]],
    )
    specialist_categories = by_archetype["specialist"].drop_duplicates(
        ["user_id", "course_category"]
    )
    assert specialist_categories["user_id"].is_unique
    assert_uniform(
        specialist_categories["course_category"], ["Data", "data", "Web", ""]
    )
    assert_uniform(
        enrollments_pdf["transaction_date"],
        pd.date_range("2023-01-01", "2025-12-31").strftime("%Y-%m-%d"),
    )

    amounts = dict(
        list(
            enrollments_pdf["amount"].groupby(
                enrollments_pdf["course_type"].fillna("Certification")
            )
        )
    )
    assert set(amounts["Free"]) == {0}
    for course_type, low, high in [("Paid", 299, 2499), ("Certification", 1999, 7999)]:
        assert low <= amounts[course_type].min() and amounts[course_type].max() <= high
        assert_uniform(
            [
                min((amount - low) * 10 // (high - low), 9)
                for amount in amounts[course_type]
            ],
            range(10),
        )


@pytest.mark.parametrize("size", [0, 2])
def test_empty_pool_falls_back_to_catalogue_and_small_pool_is_fully_sampled(
    spark, size
):
    enrollments_pdf = simulate_enrollments_pdf(
        spark, [(f"C{n}", None, "Paid") for n in range(size)], 50
    )
    assert Counter(enrollments_pdf["course_id"]) == {f"C{n}": 50 for n in range(size)}


def test_written_enrollments_are_deterministic_and_sorted(
    spark, odd_dir, tmp_path, request
):
    enrollments_df = simulate_enrollments(spark, odd_dir, str(tmp_path))
    request.getfixturevalue("as_if_large")
    assert_same_table(
        simulate_enrollments(spark, odd_dir, str(tmp_path)), enrollments_df
    )
    written_tables = Tables(spark, str(tmp_path))
    assert_same_table(
        written_tables.enrollments.drop("received_at"), enrollments_df.drop("archetype")
    )
    assert (written_tables.learners.count(), written_tables.courses.count()) == (90, 70)
    part_files = sorted(tmp_path.glob("runs/2/transactions.csv/part-*"))
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().split())
    ]
    sort_keys = [(row["UserID"], row["TransactionDate"]) for row in rows]
    assert sort_keys == sorted(sort_keys)
