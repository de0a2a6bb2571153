"""Test operator correctness and partition balance under data skew, and the physical plans of the main jobs."""

import random
import re
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentry.errors import TooLargeError, UnsafeOutputError
from segmentry.jobs import all_jobs
from segmentry.operators import profiling, purchases
from segmentry.operators.common import ordering
from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.sizing import (
    BROADCAST_LIMIT_SETTING,
    as_lookup,
    collect_bounded,
    create_local_df,
)
from segmentry.operators.features import learner_features
from segmentry.plans.recommendations.lists import build_current_recommender
from segmentry.sources.folders import shared_folder
from segmentry.sources.tables import Tables
from tests.comparing import assert_same_table
from tests.stopping import losing_executors


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, of which a third are duplicates with key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 9000, 1, 24).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS payload"
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_hot_keys_without_losing_rows(spark, skewed, how):
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS label")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, rows_per_task=100)
    assert_same_table(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_size(joined_df) < 2500


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_when_duplicates_span_partitions(skewed):
    sorted_df = ordering.balanced_sort(skewed, [F.col("payload")])
    rows = sorted(
        ordering.with_row_number(sorted_df, "position")
        .select("position", "payload")
        .collect()
    )
    assert [row.position for row in rows] == list(range(1, 9001))
    assert [row.payload for row in rows] == sorted(row.payload for row in rows)
    assert get_max_partition_size(sorted_df) < 2500


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_continue_across_partitions(spark):
    rows = (
        ordering.with_prefix_sums(spark.range(500), ["id"], {"total": "id"})
        .orderBy("id")
        .collect()
    )
    assert [row.total for row in rows] == list(accumulate(range(499), initial=0))


@pytest.mark.usefixtures("as_if_large")
def test_quartiles_are_exact_for_any_group_size(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.choice([0.0, rng.random()]) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 997)
    }
    df = create_local_df(
        spark,
        [(size, x) for size, values in groups.items() for x in values],
        "size int, x double",
    )
    for row in profiling.describe(df, ["x"], by=["size"]).collect():
        assert (row.p25, row.p50, row.p75) == pytest.approx(
            tuple(np.quantile(groups[row.size], [0.25, 0.5, 0.75]))
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("kind", ["string", "binary"])
@pytest.mark.parametrize(("entries", "is_broadcast"), [(5, True), (500, False)])
def test_lookup_is_broadcast_only_within_byte_threshold(
    spark, plan_of, kind, entries, is_broadcast
):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "1000000")
    lookup_df = spark.range(100).selectExpr(
        "id", f"array_repeat(struct({kind}(repeat('x', 100)), id), {entries}) AS more"
    )
    assert (
        "BroadcastHashJoin"
        in plan_of(spark.range(10**12).join(as_lookup(lookup_df), "id"))
    ) == is_broadcast


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(TooLargeError, match="more than 10 things"):
        collect_bounded(spark.range(11), "things", limit=10)


def test_cluster_never_falls_back_to_local_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(UnsafeOutputError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["export_sorted_enrollments", "recommend_all_learners"]
)
def test_results_are_unchanged_after_losing_caches_and_shuffle_files(
    spark, odd_dir, name
):
    expected = all_jobs()[name](spark, odd_dir).toArrow()
    with losing_executors(spark):
        assert_same_table(all_jobs()[name](spark, odd_dir), expected)


def test_features_scan_and_shuffle_enrollments_once(spark, small_dir, plan_of):
    plan = plan_of(all_jobs()["learner_features"](spark, small_dir))
    assert plan.count("enrollments.parquet") == 1 and "received_at" not in plan
    assert (
        len(re.findall(r"hashpartitioning\(user_id", plan)) == 2
    ), "one for the log and one for the learners"


@pytest.mark.usefixtures("as_if_large")
def test_hot_user_is_pre_aggregated_before_shuffle_by_user(spark, odd_dir, plan_of):
    enrollments_df = Tables(spark, odd_dir).enrollments
    aggregates_df = purchases.aggregate_purchases_by_buyer(enrollments_df, hot_rows=200)
    assert "= U000" in plan_of(aggregates_df)
    assert set(aggregates_df.collect()) == set(
        purchases.aggregate_purchases(enrollments_df).collect()
    )
    other_users_df = purchases.aggregate_purchases_by_buyer(
        enrollments_df, wanted=enrollments_df.filter("user_id <> 'U000'"), hot_rows=200
    )
    assert plan_of(other_users_df).count("enrollments.parquet") == 1
    assert set(other_users_df.collect()) == set(
        aggregates_df.filter("user_id <> 'U000'").collect()
    )


def test_features_from_bucketed_tables_need_no_shuffle(
    spark, small_dir, tmp_path, plan_of
):
    tables = Tables(spark, small_dir)
    for name in ("learners", "enrollments"):
        tables.inputs[name].write.bucketBy(8, "user_id").saveAsTable(
            name, path=str(tmp_path / name)
        )
    features_df = learner_features(
        spark.table("learners"), tables.courses, spark.table("enrollments")
    )
    assert "hashpartitioning" not in plan_of(features_df)


@pytest.mark.parametrize(
    "name",
    [
        "learner_features",
        "recommend_all_learners",
        "learner_search",
        "upload_schema_check",
    ],
)
def test_no_cross_joins_or_python_udfs_before_or_after_checkpoints(
    spark, small_dir, plan_of, monkeypatch, name
):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.append(plan_of(all_jobs()[name](spark, small_dir)))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", "".join(plans))


def test_recommending_from_shortlists_needs_no_shuffle(spark, small_dir, plan_of):
    assert "hashpartitioning" not in plan_of(
        build_current_recommender(Tables(spark, small_dir)).recommend()
    )


def test_plans_use_column_pruning_and_top_k(spark, small_dir, plan_of):
    assert (
        "ReadSchema: struct<transaction_date:string,amount:decimal(18,2)>"
        in plan_of(all_jobs()["monthly_revenue"](spark, small_dir))
    )
    assert "TakeOrderedAndProject" in plan_of(
        all_jobs()["recent_enrollments"](spark, small_dir)
    )
