"""Test data skipping: lookups and incremental refreshes scan only rows near the requested keys and miss no matches."""

import re

import pytest
from pyspark.sql import functions as F
from segmentry.operators.common.sizing import create_local_df
from segmentry.operators.explorer import build_record_pages, merge_record_pages
from segmentry.plans.dashboard import explorer, records
from segmentry.plans.features.refresh import incremental_feature_refresh
from segmentry.plans.files.exports import export_segment_table
from segmentry.plans.population import current_cards
from segmentry.sources.files import write_parquet
from segmentry.sources.records import PublishedRecords, publish_records
from segmentry.sources.skipping import ROWS_PER_PAGE, key_filter
from segmentry.sources.sorted_table import SortedTable
from segmentry.sources.tables import Tables
from tests import made_up
from tests.comparing import assert_same_table, run_reference_sql
from tests.scanning import count_scanned_rows

LEARNERS, COURSES_EACH = 60_000, 5


def write_large_platform(spark, data_dir):
    """Write a large dataset in which every learner has bought all five courses of the worked example."""
    ids_df = spark.range(0, LEARNERS, 1, 4).selectExpr(
        "id", f"format_string('U%05d', id * 7919 % {LEARNERS}) AS user_id"
    )
    profile_exprs = (
        "'Name' AS user_name",
        "30 AS age",
        "'Other' AS gender",
        "user_id AS email",
    )
    ids_df.selectExpr("user_id", *profile_exprs).write.parquet(
        f"{data_dir}/learners.parquet"
    )
    ids_df.selectExpr("user_id", "id % 3 AS cluster_id").write.parquet(
        f"{data_dir}/learner_clusters.parquet"
    )
    enrollments_df = ids_df.selectExpr(
        "user_id",
        "explode(array('I1', 'I2', 'I3', 'I4', 'I5')) AS course_id",
        "'2025-01-01' AS transaction_date",
        "CAST(id % 90 AS decimal(18,2)) AS amount",
        "TIMESTAMP_NTZ '2025-01-01' AS received_at",
    )
    enrollments_df.write.parquet(f"{data_dir}/enrollments.parquet")
    return made_up.write_tables(
        data_dir, {"courses": made_up.make_worked_example()["courses"]}
    )


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    return write_large_platform(spark, tmp_path_factory.mktemp("large"))


def test_refreshing_100_learners_scans_under_10_percent_of_aggregates(
    spark, tmp_path, monkeypatch
):
    data_dir = write_large_platform(spark, tmp_path)
    output_dir = str(tmp_path / "out")
    read_dfs = []
    incremental_feature_refresh(spark, data_dir, output_dir)
    buyer_ids = [f"U{n:05}" for n in range(300, LEARNERS, LEARNERS // 100)]
    made_up.write_tables(
        tmp_path,
        {
            "enrollments": [
                made_up.make_purchase_row(user_id, "I9", "2025-10-05", 7)
                for user_id in buyer_ids
            ]
        },
    )

    original_read_near = SortedTable.read_near
    monkeypatch.setattr(
        SortedTable,
        "read_near",
        lambda *args: read_dfs.append(original_read_near(*args)) or read_dfs[-1],
    )
    refreshed_df = incremental_feature_refresh(spark, data_dir, output_dir)
    assert_same_table(
        refreshed_df, run_reference_sql(data_dir, "incremental_feature_refresh")
    )
    assert (
        100 * COURSES_EACH
        <= sum(count_scanned_rows(df, "tallies") for df in read_dfs)
        < LEARNERS * COURSES_EACH / 10
    )


@pytest.mark.parametrize(
    ("keys", "most_rows"),
    [
        (range(0), 0),
        (range(5, 200_000, 500), 400 * ROWS_PER_PAGE),
        ([*range(1000), *range(199_000, 200_000)], 2000 + 4 * ROWS_PER_PAGE),
        (range(50_000, 70_000), 20_000 + 2 * ROWS_PER_PAGE),
    ],
)
def test_key_filter_finds_all_keys_and_skips_other_pages(
    spark, tmp_path, keys, most_rows
):
    key_col = F.format_string("it's é\\%06d", "id").alias("key")
    table_df = write_parquet(
        spark.range(200_000).select(key_col, "id"),
        str(tmp_path),
        "table",
        lookup_by=["key"],
    )
    matched_df = table_df.filter(
        key_filter(
            create_local_df(spark, zip(keys), "id bigint").select(key_col), "key"
        )
    )
    assert sorted(row.id for row in matched_df.collect()) == list(keys)
    assert count_scanned_rows(matched_df, "table") <= most_rows


def test_profile_lookup_scans_one_page_of_segment_table(spark, large_dir, tmp_path):
    output_dir = str(tmp_path)
    export_segment_table(spark, large_dir, output_dir)
    profile_df = explorer.learner_profile(spark, large_dir, "U31234", output_dir)
    segment_df = explorer.learner_segment(spark, output_dir, "U31234")
    assert (
        profile_df.first().email == "U31234"
        and segment_df.collect() == profile_df.select(segment_df.columns).collect()
    )
    assert (
        0
        < count_scanned_rows(profile_df, "segments")
        == count_scanned_rows(segment_df, "segments")
        <= ROWS_PER_PAGE
    )
    assert (
        count_scanned_rows(
            explorer.learner_segment(spark, output_dir, "U31234x"), "segments"
        )
        == 0
    )


def test_history_lookup_scans_one_page_of_one_partition(
    spark, large_dir, tmp_path, capsys
):
    output_dir = str(tmp_path)
    records.publish_learner_records(spark, large_dir, output_dir)
    history_df = explorer.learner_history(
        spark, "nowhere", "U31234", records_dir=output_dir
    )
    assert (
        history_df.collect()
        == explorer.learner_history(spark, large_dir, "U31234").collect()
    )
    # The sort scans its input twice.
    assert 0 < count_scanned_rows(history_df, "learner_records") <= 2 * ROWS_PER_PAGE
    history_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*bucket#\d+L = \d+", capsys.readouterr().out
    )


def test_large_histories_are_paginated_and_fully_reassembled(
    spark, tmp_path, as_if_large
):
    dataset = made_up.generate_edge_case_platform()
    output_dir = str(tmp_path / "out")
    dataset["enrollments"] += [
        row for row in dataset["enrollments"] if row[0] in ("U000", "u003", None)
    ] * 8
    tables = Tables(spark, made_up.write_tables(tmp_path, dataset))
    publish_records(
        build_record_pages(
            current_cards(tables), tables.enrollments, tables.courses, hot_rows=30
        ),
        output_dir,
    )
    pages_df = PublishedRecords(spark, output_dir).pages()
    expected = run_reference_sql(tables.data_dir, "publish_learner_records")
    assert pages_df.agg(F.max(F.size("history"))).first()[0] == 1000
    assert_same_table(merge_record_pages(pages_df), expected)

    for user_id in ("U000", "U085", "closed", "u003", "", None):
        expected_record = expected.filter(
            [row_user_id == user_id for row_user_id in expected["user_id"].to_pylist()]
        )
        assert_same_table(
            records.learner_record(spark, output_dir, user_id), expected_record
        )
    for job in (explorer.learner_history, explorer.learner_profile):
        assert_same_table(
            job(spark, "nowhere", "U000", records_dir=output_dir),
            job(spark, tables.data_dir, "U000"),
        )
