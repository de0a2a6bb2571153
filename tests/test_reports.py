"""Tests for approximate aggregates, table previews and the output files of the reporting jobs."""

import json

import pytest

from segmentry.plain_sql import plain_sql
from segmentry.plans.dashboard import pages, sales
from segmentry.plans.exploration import inputs, learners, report
from segmentry.plans.features.learners import (
    quarterly_feature_snapshots,
    scaled_features,
)
from tests import made_up
from tests.comparing import assert_same_table, query, run_reference_sql


def test_approx_active_learners_are_within_tolerance(spark, data_dir):
    sql = f"""SELECT strftime(enrolled_on, '%Y-%m') AS year_month, course_category, count(*), count(DISTINCT user_id)
              FROM ({plain_sql("enriched_enrollments")})
              WHERE user_id IS NOT NULL AND enrolled_on IS NOT NULL AND course_category IS NOT NULL
              GROUP BY CUBE (year_month, course_category)"""
    exact_counts = {
        row[:2]: row[2:]
        for row in query(data_dir, sql).to_pandas().itertuples(index=False)
    }
    estimates = sales.approx_active_learners(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        row_count, buyer_count = exact_counts[row[:2]]
        assert row[2:] == (row_count, pytest.approx(buyer_count, rel=0.04, abs=1))


def test_approx_quartiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = """SELECT course_type, course_category, list(amount) FROM enrollments LEFT JOIN courses USING (course_id)
             WHERE amount IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {
        row[:2]: row[2]
        for row in query(data_dir, sql).to_pandas().itertuples(index=False)
    }
    estimates = sales.approx_spend_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row[:2]]
        assert (row.amount_count, row.min_amount, row.max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for quantile, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert value in amounts
            assert (amounts < value).sum() <= (quantile + 0.005) * len(amounts) + 1
            assert (amounts <= value).sum() >= (quantile - 0.005) * len(amounts) - 1


def test_previews_show_first_rows_with_all_columns(spark, odd_dir):
    previews = inputs.table_previews(spark, odd_dir).orderBy("row_no").collect()
    for table in ("learners", "courses", "enrollments"):
        expected_rows = query(odd_dir, f"FROM {table} ORDER BY ALL LIMIT 5").to_pylist()
        preview_rows = [row for row in previews if row.table_name == table]
        expected_keys = [
            (row_no, row.get("user_id"), row.get("course_id"))
            for row_no, row in enumerate(expected_rows, 1)
        ]
        assert [row[1:4] for row in preview_rows] == expected_keys
        assert [list(json.loads(row.row_text)) for row in preview_rows] == [
            list(row) for row in expected_rows
        ]


def test_constant_features_scale_to_zero_with_null_correlation_and_one_populated_bin(
    spark, tmp_path
):
    platform = made_up.make_worked_example()
    platform["learners"] = [(f"U{n}", None, 33, None, None) for n in range(49)]
    platform["enrollments"] = [
        made_up.make_purchase_row(f"U{n}", "I1", "2024-01-01", "0.10")
        for n in range(49)
    ]
    data_dir = made_up.write_tables(tmp_path, platform)

    assert {
        row[1:]
        for row in scaled_features(spark, data_dir, str(tmp_path / "out")).collect()
    } == {(0.0,) * 12}
    assert spark.read.parquet(f"{tmp_path}/out/scaler.parquet").where(
        "feature_name = 'age'"
    ).first()[1:] == (33, 0)
    assert {
        row[2:] for row in learners.feature_correlations(spark, data_dir).collect()
    } == {(None, 49)}
    bins = learners.age_histogram(spark, data_dir).orderBy("bin_no").collect()
    assert (bins[0].bin_low, bins[-1].bin_high, bins[10].learner_count) == (
        32.5,
        33.5,
        49,
    )


def test_report_writes_data_for_every_chart(spark, odd_dir, tmp_path):
    report.exploratory_report(spark, odd_dir, str(tmp_path))
    for chart in (
        "age_histogram",
        "gender_share",
        "category_demand",
        "monthly_revenue",
        "feature_correlations",
    ):
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/{chart}.parquet"),
            run_reference_sql(odd_dir, chart),
        )
    feature_row_count = run_reference_sql(odd_dir, "encoded_features").num_rows
    assert (
        spark.read.parquet(f"{tmp_path}/pca_projection.parquet").count()
        == feature_row_count
    )
    assert (
        spark.read.parquet(f"{tmp_path}/pca_explained_variance.parquet").count() == 18
    )
    segment_count = run_reference_sql(odd_dir, "segment_names").num_rows
    assert (
        spark.read.csv(f"{tmp_path}/segment_profiles.csv", header=True).count()
        == segment_count
    )


def test_analytics_page_writes_rating_histogram(spark, odd_dir, tmp_path):
    pages.dashboard_analytics(spark, odd_dir, str(tmp_path))
    written_df = spark.read.parquet(f"{tmp_path}/rating_histogram.parquet")
    assert_same_table(
        written_df, run_reference_sql(odd_dir, "rating_histogram_by_type")
    )


def test_snapshot_partitions_can_be_read_and_overwritten_independently(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, made_up.make_worked_example())
    out_dir = str(tmp_path / "out")
    quarterly_feature_snapshots(spark, data_dir, out_dir)
    made_up.write_tables(
        tmp_path, {"enrollments": [made_up.make_purchase_row("U5", "I1", "2024-01-01")]}
    )
    quarterly_feature_snapshots(spark, data_dir, out_dir, snapshot_date="2024-06-30")

    def read_user_ids(snapshot_date):
        partition_df = spark.read.parquet(
            f"{out_dir}/snapshots.parquet/snapshot_date={snapshot_date}"
        )
        return sorted(row.user_id for row in partition_df.collect())

    assert read_user_ids("2024-03-31") == ["U1", "U2", "U4", "U6"]
    assert read_user_ids("2024-06-30") == ["U1", "U2", "U3", "U4", "U5", "U6"]
