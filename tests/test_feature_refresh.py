"""Test that a refresh scans stored aggregates once per batch and that small appends do not rewrite existing data."""

from datetime import datetime

import pytest

from segmentry.plans.features.refresh import incremental_feature_refresh
from segmentry.sources import skipping
from segmentry.sources.sorted_table import SortedTable
from segmentry.sources.stored import KeyedTable
from tests import made_up
from tests.comparing import assert_same_table, run_reference_sql


@pytest.mark.usefixtures("as_if_large")
def test_batch_with_many_learners_scans_aggregates_once(spark, odd_dir, monkeypatch):
    df_class = type(spark.range(0))
    scans = []
    upserted_versions = []
    original_count = df_class.count
    original_upsert = KeyedTable.upsert

    def record_scans(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        parquet_scans = [
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if leaf.nodeName().startswith("Scan parquet")
        ]
        scans.extend(
            scan
            for scan in parquet_scans
            if "/tallies/" in scan.relation().location().rootPaths().toString()
        )
        return df

    def spy_upsert(table, df, version):
        upserted_versions.append(version)
        original_upsert(table, record_scans(df), version)

    monkeypatch.setattr(skipping, "_MOST_LISTED_KEYS", 0)
    monkeypatch.setattr(df_class, "count", lambda df: original_count(record_scans(df)))
    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    refreshed_df = incremental_feature_refresh(spark, odd_dir)
    assert_same_table(
        refreshed_df, run_reference_sql(odd_dir, "incremental_feature_refresh")
    )
    assert len(scans) == len(upserted_versions) > 1


def test_last_batch_with_empty_initial_load_null_ids_duplicates_and_month_without_learners(
    spark, tmp_path
):
    enrollments = [
        *[made_up.make_purchase_row("U1", "I1", "2025-10-02", 5)] * 2,
        made_up.make_purchase_row("U2", "I2", "2025-10-03", 5),
        made_up.make_purchase_row(None, "I1", "2025-11-02", 5),
        made_up.make_purchase_row("U9", "I1", "2025-11-03", 5),
        ("U2", None, None, None, datetime(2025, 12, 1)),
    ]
    example = made_up.make_worked_example()
    data_dir = made_up.write_tables(tmp_path, {**example, "enrollments": enrollments})
    expected = run_reference_sql(data_dir, "incremental_feature_refresh")
    made_up.write_tables(tmp_path, {"learners": example["learners"][:1]})
    refreshed_df = incremental_feature_refresh(spark, data_dir)
    assert_same_table(refreshed_df, expected)
    assert dict(refreshed_df.select("user_id", "last_batch").dropna().collect()) == {
        "U1": "2025-10",
        "U2": "2025-12",
    }


@pytest.mark.parametrize("has_noted_counts", [True, False])
def test_large_first_append_is_compacted_only_after_later_appends_exceed_its_size(
    spark, tmp_path, has_noted_counts
):
    keys_df = spark.range(0, 25, 1, 1)
    table = SortedTable(str(tmp_path), keys_df, "id")

    def get_active_append_ranges():
        return {
            file.split("/")[-2].split("_")[1]
            for file in table.read_near(keys_df).inputFiles()
        }

    table.append(keys_df.filter("id < 10"), 0)
    if not has_noted_counts:
        next(tmp_path.glob("*/_ROWS_10")).unlink()
    for key in range(10, 25):
        table.append(keys_df.filter(f"id = {key}"), key)
        if key == 12:
            assert get_active_append_ranges() == {"appends1-1", "appends2-4"}
    assert get_active_append_ranges() == {"appends1-16"}
    assert sorted(row.id for row in table.read_near(keys_df).collect()) == list(
        range(25)
    )
