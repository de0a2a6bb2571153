"""Tests that per-buyer work uses more partitions as enrollments grow, regardless of the session's shuffle partitions."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from segmentry.jobs import all_jobs
from segmentry.operators import features
from segmentry.operators.common.sizing import BROADCAST_LIMIT_SETTING, materialize
from segmentry.operators.preferences import gather_buyers
from segmentry.operators.purchases import ROWS_PER_TASK_SETTING
from segmentry.operators.recommending import evaluation, serving, tastes
from segmentry.plans.recommendations.lists import build_current_recommender
from segmentry.sources.tables import Tables
from tests.comparing import assert_same_table, run_reference_sql

ROWS_PER_TASK = 40


@pytest.fixture
def small_tasks(spark):
    """Disable the broadcast threshold so that no input counts as small, and target a few dozen purchases per task."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.usefixtures("small_tasks")
def test_drilldown_shuffles_buyers_once_into_small_partitions(spark, odd_dir, capsys):
    drilldown_df = all_jobs()["revenue_drilldown"](spark, odd_dir)
    drilldown_df.explain("formatted")
    (num_partitions,) = re.findall(
        r"hashpartitioning\(user_id.*, (\d+)\)", capsys.readouterr().out
    )
    assert (
        int(num_partitions) * ROWS_PER_TASK
        >= Tables(spark, odd_dir).enrollments.count()
    )
    assert_same_table(drilldown_df, run_reference_sql(odd_dir, "revenue_drilldown"))


class StopAfterBuyerAggregation(Exception):
    """Raised to abort a job early when its remaining steps are not under test."""


def record_task_sizes(monkeypatch, stop=False):
    """Patch `gather_buyers` and return a list that records the mean rows per partition of each call's result."""
    sizes = []

    def spy_gather_buyers(*args):
        buyers_df = gather_buyers(*args)
        sizes.append(buyers_df.count() / max(buyers_df.rdd.getNumPartitions(), 1))
        if stop:
            raise StopAfterBuyerAggregation
        return buyers_df

    for module in (features, tastes):
        monkeypatch.setattr(module, "gather_buyers", spy_gather_buyers)
    return sizes


@pytest.mark.parametrize(
    "name",
    [
        "buyer_preferences",
        "incremental_feature_refresh",
        "stream_online_segments",
        "quarterly_feature_snapshots",
    ],
)
def test_buyer_aggregates_are_unchanged_with_small_partitions(
    spark, odd_dir, request, monkeypatch, name
):
    expected = all_jobs()[name](spark, odd_dir).toArrow()
    request.getfixturevalue("small_tasks")
    sizes = record_task_sizes(monkeypatch)
    assert_same_table(all_jobs()[name](spark, odd_dir), expected)
    assert 0 < max(sizes) <= ROWS_PER_TASK


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "name",
    [
        "learner_features",
        "categorical_codes",
        "blend_weight_comparison",
        "candidate_bounds",
        "stream_recommendation_requests",
        "recommend_all_learners",
        "recommend_on_request",
        "recommendation_course_exposure",
        "recommendation_list_kpis",
        "recommendation_page",
        "recommendation_refresh",
        "recommendation_score_breakdown",
    ],
)
def test_job_aggregates_buyers_in_small_partitions(spark, odd_dir, monkeypatch, name):
    sizes = record_task_sizes(monkeypatch, stop=True)
    with pytest.raises(StopAfterBuyerAggregation):
        all_jobs()[name](spark, odd_dir)
    assert 0 < sizes[0] <= ROWS_PER_TASK


def get_max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def create_top_five_lists_df(spark, num_learners, first_course=0):
    return spark.range(5 * num_learners).selectExpr(
        "string(id div 5) AS user_id",
        f"string(id % 5 + {first_course}) AS course_id",
        "id % 5 + 1 AS list_rank",
    )


@pytest.mark.usefixtures("small_tasks")
def test_list_changes_are_computed_in_small_partitions(spark):
    changes_df = evaluation.list_changes(
        create_top_five_lists_df(spark, 100),
        create_top_five_lists_df(spark, 100, first_course=1),
    )
    assert dict(changes_df.groupBy("change_kind").count().collect()) == {
        "added": 100,
        "dropped": 100,
        "moved": 400,
    }
    assert get_max_partition_size(changes_df) <= 1.5 * ROWS_PER_TASK


@pytest.mark.usefixtures("small_tasks")
def test_list_kpis_are_aggregated_in_small_partitions(spark):
    lists_df = create_top_five_lists_df(spark, 799).selectExpr(
        "*", "double(list_rank) AS course_rating", "1 / list_rank AS score"
    )
    kpis_df = evaluation.list_kpis(
        lists_df, spark.range(800).selectExpr("string(id) AS user_id")
    )
    assert set(kpis_df.collect()) == {(str(n), 5, 3.0, 1.0) for n in range(799)} | {
        ("799", 0, None, None)
    }
    assert get_max_partition_size(kpis_df) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "name", ["recommend_on_request", "stream_recommendation_requests"]
)
def test_large_request_batches_join_learners_in_small_partitions(
    spark, odd_dir, request, monkeypatch, name
):
    expected = all_jobs()[name](spark, odd_dir).toArrow()
    materialized_dfs = []
    request.getfixturevalue("small_tasks")
    monkeypatch.setattr(
        serving,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assert_same_table(all_jobs()[name](spark, odd_dir), expected)
    holdings_count = (
        build_current_recommender(Tables(spark, odd_dir))
        .learners.select(F.explode("holdings"))
        .count()
    )
    assert materialized_dfs[0].rdd.getNumPartitions() * ROWS_PER_TASK >= holdings_count


@pytest.mark.usefixtures("small_tasks")
def test_stored_preferences_are_sorted_in_small_partitions(spark, odd_dir, tmp_path):
    all_jobs()["recommendation_page"](spark, odd_dir, str(tmp_path))
    files = sorted(tmp_path.glob("runs/*/tastes/part-*"))
    learners = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [row["user_id"] for row in learners] == sorted(
        Tables(spark, odd_dir).clusters.toPandas()["user_id"]
    )
    assert len(files) * ROWS_PER_TASK >= sum(len(row["holdings"]) for row in learners)
