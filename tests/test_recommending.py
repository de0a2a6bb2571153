"""Recommender tests beyond the reference SQL: custom weights, long lists, written output and collaborative filtering."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentry.operators.recommending import single_learner
from segmentry.operators.recommending.hybrid import HybridRecommender
from segmentry.operators.recommending.scoring import LIST_COLUMNS, BlendWeights
from segmentry.plans.recommendations import lists, measures
from segmentry.sources.files import read_csv
from segmentry.sources.stored import StoredTable
from segmentry.sources.tables import Tables
from tests import made_up
from tests.comparing import assert_same_table, query, run_reference_sql
from tests.stopping import stopped_while_writing


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(2, 10_000))
def test_candidate_pruning_matches_reference_on_random_data(
    spark, tmp_path_factory, seed
):
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("random"), made_up.generate_edge_case_platform(seed)
    )
    assert_same_table(
        lists.recommend_all_learners(spark, data_dir),
        run_reference_sql(data_dir, "recommend_all_learners"),
    )


def test_rounded_score_ties_are_broken_by_course_id(spark, tmp_path):
    # One very popular course pushes all other popularity differences below the fourth decimal, except for its owners.
    rng = random.Random(5)
    courses = [
        (f"C{n:03}", f"Topic {n % 2}", "Paid", "Beginner", rng.choice([4.0, 4.5]))
        for n in range(120)
    ]
    enrollments = [made_up.make_purchase_row("U00", "C060", "2025-01-01")] * 60_000
    enrollments += [
        made_up.make_purchase_row(
            f"U{rng.randrange(30):02}", rng.choice(courses)[0], "2025-01-01"
        )
        for _ in range(600)
    ]
    platform = {
        "courses": courses,
        "enrollments": enrollments,
        "learner_clusters": [(f"U{n:02}", 0) for n in range(32)],
    }
    data_dir = made_up.write_tables(tmp_path, platform)
    assert_same_table(
        lists.recommend_all_learners(spark, data_dir),
        run_reference_sql(data_dir, "recommend_all_learners"),
    )


def test_batch_matches_single_learner_recommendations_with_custom_weights(
    spark, odd_dir
):
    tables = Tables(spark, odd_dir)
    weights = BlendWeights(0.15, 0.05, 0.8)
    batch_df = HybridRecommender(
        tables.courses, tables.enrollments, tables.clusters
    ).recommend(17, weights)
    for user_id in ("U000", "U002", "U030", "closed"):
        single_df = single_learner.recommend(
            tables.courses, tables.enrollments, tables.clusters, user_id, 17, weights
        )
        assert_same_table(
            batch_df.where(batch_df.user_id == user_id).select(*LIST_COLUMNS), single_df
        )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        BlendWeights(match=-0.2)


def test_rerun_overwrites_previous_recommendations(
    spark, example_dir, tmp_path, caplog
):
    caplog.set_level("INFO", "segmentry")
    lists.recommend_all_learners(spark, example_dir, str(tmp_path))
    top_two_df = lists.recommend_all_learners(
        spark, example_dir, str(tmp_path), top_n=2
    )
    assert_same_table(
        read_csv(spark, f"{tmp_path}/recommendations.csv", dict(top_two_df.dtypes)),
        top_two_df,
    )
    assert (
        "Wrote 18 recommendation rows" in caplog.text
        and "Wrote 10 recommendation rows" in caplog.text
    )


def test_requests_for_unknown_users_are_reported(spark, odd_dir, tmp_path):
    lists.recommend_on_request(spark, odd_dir, str(tmp_path))
    unknown_sql = """SELECT DISTINCT request_id, user_id FROM dashboard_requests ANTI JOIN learner_clusters USING (user_id)
                 WHERE page_name = 'recommendations'"""
    reported_df = read_csv(
        spark,
        f"{tmp_path}/unknown_users.csv",
        {"request_id": "bigint", "user_id": "string"},
    )
    assert_same_table(reported_df, query(odd_dir, unknown_sql))


def test_refresh_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path)
    stored_table = StoredTable(spark, f"{tmp_path}/lists")
    with stopped_while_writing("lists/v1_"):
        lists.recommendation_refresh(spark, odd_dir, out_dir)
    assert stored_table.version == 0
    changes_df = lists.recommendation_refresh(spark, odd_dir, out_dir)
    assert_same_table(changes_df, run_reference_sql(odd_dir, "recommendation_refresh"))
    assert lists.recommendation_refresh(spark, odd_dir, out_dir).isEmpty()
    assert_same_table(
        stored_table.read(), run_reference_sql(odd_dir, "recommend_all_learners")
    )


def split_courses_by_date(data_dir):
    """Split each registered learner's catalogue courses by first enrollment: before October 2025, and from then on."""
    owned_pdf = run_reference_sql(data_dir, "owned_courses").to_pandas().dropna()
    for table, key in (("learners", "user_id"), ("courses", "course_id")):
        owned_pdf = owned_pdf[
            owned_pdf[key].isin(query(data_dir, f"FROM {table}")[key].to_pylist())
        ]
    is_train = owned_pdf["first_enrolled_on"].astype(str) < "2025-10"
    return (
        split.groupby("user_id")["course_id"].agg(set).to_dict()
        for split in (owned_pdf[is_train], owned_pdf[~is_train])
    )


def test_collaborative_recommendations_predict_holdout_purchases_and_are_personalized(
    spark, medium_dir, tmp_path
):
    result_pdf = (
        measures.collaborative_recommendations(spark, medium_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    recommended = result_pdf.groupby("user_id")["course_id"].agg(set)
    train, holdout = split_courses_by_date(medium_dir)
    buyer_counts = Counter(course for owned in train.values() for course in owned)
    by_popularity = [course for course, _ in buyer_counts.most_common()]
    eval_users = [user for user in holdout if user in train]

    hit_rate = sum(
        bool(recommended[user] & holdout[user]) for user in eval_users
    ) / len(eval_users)
    random_hit_rate = sum(
        5 * len(holdout[user]) / len(by_popularity) for user in eval_users
    ) / len(eval_users)
    assert hit_rate >= 5 * random_hit_rate
    assert spark.read.parquet(
        f"{tmp_path}/quality.parquet"
    ).first().hit_rate == pytest.approx(hit_rate)
    popular_courses = {
        c
        for owned in train.values()
        for c in [c for c in by_popularity[: len(owned) + 5] if c not in owned][:5]
    }
    assert result_pdf["course_id"].nunique() > len(popular_courses)


def test_collaborative_recommendations_are_complete_and_ignore_duplicate_and_holdout_rows(
    spark, odd_dir, tmp_path
):
    result = measures.collaborative_recommendations(spark, odd_dir).toArrow()
    result_pdf = result.to_pandas().sort_values(
        ["score", "course_id"], ascending=[False, True]
    )
    train, _ = split_courses_by_date(odd_dir)
    train_courses = set().union(*train.values())
    assert set(result_pdf["user_id"]) <= set(train)
    for user_id, owned in train.items():
        user_pdf = result_pdf[result_pdf["user_id"] == user_id]
        assert list(user_pdf["list_rank"]) == list(
            range(1, min(5, len(train_courses - owned)) + 1)
        )
        assert (
            user_pdf["course_id"].is_unique
            and set(user_pdf["course_id"]) <= train_courses - owned
        )

    platform = made_up.generate_edge_case_platform()
    platform["enrollments"] += (
        platform["enrollments"][:200]
        + [made_up.make_purchase_row("U010", "C33", "2025-11-11")] * 50
    )
    assert_same_table(
        measures.collaborative_recommendations(
            spark, made_up.write_tables(tmp_path, platform)
        ),
        result,
    )
