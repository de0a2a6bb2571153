"""Test rule statistics against a pure-Python reference, and the held-out accuracy of both quality models."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segmentry.llm import queries
from segmentry.llm.quality import classifier
from segmentry.llm.quality.classifier import (
    fit_grader,
    grade_documents,
    filter_by_grade,
)
from segmentry.llm.quality.features import hashed_features
from segmentry.llm.quality.isolation_forest import IsolationForest, average_path_length
from segmentry.llm.quality.ordinal import feature_scales, fit_ordinal
from segmentry.llm.quality.rules import (
    apply_rules,
    fit_anomaly_rule,
    compute_rule_statistics,
)
from segmentry.llm.quality.statistics import STATISTIC_COLUMNS, count_statistics
from segmentry.operators.common.sizing import create_local_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_low_quality_text,
    generate_text,
    split_words,
)

TEXT_FRAGMENTS = [*"ab \n\r\t#<é\xa0😀", "a a a a a ", "x y\n", "\n\n"]


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_statistics_match_reference_counts(texts):
    counts = count_statistics(pa.array(["sliced off", *texts], pa.string())[1:])
    assert list(
        zip(*(counts[name] for name in STATISTIC_COLUMNS[:5]), strict=True)
    ) == list(map(plain_counts, texts))


def test_outliers_score_higher_even_on_constant_feature():
    points = np.random.default_rng(0).normal(size=(600, 3)) * [1, 1, 0]
    forest = IsolationForest.fit(points[:500])
    assert (
        forest.scores(np.array([[9.0, 0, 0], [0, 0, 1]]), 0.01).min()
        > forest.scores(points[500:], 0.01).max()
    )


def test_anomaly_scores_match_recursive_tree_traversal():
    points = np.random.default_rng(2).normal(size=(70, 2))
    forest = IsolationForest.fit(points[:50] * 0.7, trees=9, tree_points=32)

    def compute_path_length(tree, node, point):
        if forest.feature[tree, node] < 0:
            return forest.remaining[tree, node]
        value = point[forest.feature[tree, node]]
        low = forest.low[tree, node]
        high = forest.high[tree, node]
        survival_prob = (high - low + 0.01) / (
            max(high, value) - min(low, value) + 0.01
        )
        return 1 + survival_prob * compute_path_length(
            tree, 2 * node + (1 if value <= forest.split[tree, node] else 2), point
        )

    path_lengths = np.array(
        [[compute_path_length(tree, 0, point) for tree in range(9)] for point in points]
    )
    assert forest.scores(points, 0.01) == pytest.approx(
        2 ** (-path_lengths.mean(axis=1) / average_path_length(32))
    )


def test_threshold_is_median_of_minimum_error_candidates(spark):
    stats_df = compute_rule_statistics(
        documents(
            spark,
            [
                (
                    n,
                    (
                        generate_low_quality_text(n, 90)
                        if n < 10
                        else generate_text(n, 90)
                    ),
                )
                for n in range(60)
            ],
        )
    )
    labels_df = create_local_df(
        spark, [(n, int(n > 10)) for n in range(60)], "doc_id bigint, quality int"
    )
    rule = fit_anomaly_rule(stats_df, labels_df)
    scores = (
        apply_rules(stats_df, rule)
        .orderBy("doc_id")
        .toPandas()["anomaly_score"]
        .to_numpy()
    )
    error_counts = [
        ((scores < step / 1000) != (np.arange(60) > 10)).sum() for step in range(1001)
    ]
    best_thresholds = [
        step / 1000
        for step, count in enumerate(error_counts)
        if count == min(error_counts)
    ]
    assert (
        len(best_thresholds) > 2
        and rule.threshold == best_thresholds[len(best_thresholds) // 2]
    )


def test_calibrated_rule_classifies_unlabelled_documents(spark):
    texts = {
        n: (
            generate_low_quality_text(n, 60 + n)
            if n % 5 == 0
            else generate_text(n, 60 + n)
        )
        for n in range(300)
    }
    edge_case_rows = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            None,
            generate_text(1, 19),
            generate_text(2, 20) + " again" * 9,
        ]
    ]
    stats_df = compute_rule_statistics(
        documents(spark, [*texts.items(), *edge_case_rows])
    )
    labels = [(n, int(n % 5 > 0)) for n in range(150)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    rule = fit_anomaly_rule(
        stats_df, create_local_df(spark, labels, "doc_id bigint, quality int")
    )
    result_df = apply_rules(stats_df, rule)
    assert to_multiset(result_df.where("doc_id >= 150"), "doc_id", "kept") == Counter(
        (n, n % 5 > 0) for n in range(150, 300)
    )
    assert to_multiset(
        result_df.where("doc_id IS NULL"), "base_failed", "kept"
    ) == Counter([(True, False)] * len(edge_case_rows))


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_only_base_rules_apply_when_a_label_class_is_missing(spark, labels):
    stats_df = compute_rule_statistics(
        documents(
            spark,
            [
                (0, generate_text(0, 50)),
                (1, generate_low_quality_text(0, 50)),
                (2, "short"),
            ],
        )
    )
    rule = fit_anomaly_rule(
        stats_df, create_local_df(spark, labels, "doc_id bigint, quality int")
    )
    assert to_multiset(apply_rules(stats_df, rule), "doc_id", "kept") == Counter(
        [(0, True), (1, True), (2, False)]
    )
    assert apply_rules(compute_rule_statistics(documents(spark, [])), rule).count() == 0


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, 3))
    ratings = np.searchsorted(
        [-1.0, 0.5, 2.0], values @ [2.0, -1.0, 0.0] + rng.logistic(size=len(values))
    )
    model = fit_ordinal(
        np.arange(0, values.size + 1, 3),
        np.arange(values.size) % 3,
        values.ravel(),
        ratings,
        0.01,
    )
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [2, -1, 0, -1, 0.5, 2], abs=0.08
    )


def test_sparse_fit_minimizes_dense_reference_loss():
    rng = np.random.default_rng(1)
    matrix = rng.random((150, 25)) * (rng.random((150, 25)) < 0.5)
    ratings = np.searchsorted(
        [0.0, 2.0], matrix[:, :2] @ [9.0, -6.0] + rng.logistic(size=len(matrix))
    )
    rows, features = matrix.nonzero()
    model = fit_ordinal(
        np.searchsorted(rows, range(151)),
        features,
        matrix[rows, features],
        ratings,
        0.01,
    )
    scales = feature_scales(rows, features, matrix[rows, features], ratings)

    def loss(params):
        thresholds = np.array([-np.inf, *params[25:], np.inf])
        scores = matrix @ params[:25]
        probabilities = 1 / (1 + np.exp(thresholds[ratings] - scores)) - 1 / (
            1 + np.exp(thresholds[ratings + 1] - scores)
        )
        return (
            0.005 * np.square(params[:25] / scales).sum() - np.log(probabilities).sum()
        )

    fitted_params = np.concatenate([model.weights, model.thresholds])
    assert model.weights.all() and len(set(scales)) == 3
    assert (
        max(
            abs(loss(fitted_params + step) - loss(fitted_params - step)) / 2e-5
            for step in 1e-5 * np.eye(27)
        )
        < 0.02
    )


@pytest.mark.parametrize("seed", range(3))
def test_small_mostly_negative_training_set_keeps_clean_documents(
    spark, medium_dir, seed
):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    ratings_df = queries.labels_to_ratings(
        queries.read_table(spark, medium_dir, "labels")
    )
    shuffled_df = ratings_df.orderBy(F.xxhash64("doc_id", F.lit(seed)))
    model = fit_grader(
        docs_df,
        shuffled_df.where("grade = 2")
        .limit(8)
        .union(shuffled_df.where("grade < 2").limit(12)),
    )
    clean_df = grade_documents(docs_df, model, 2).join(
        ratings_df.where("grade = 2"), "doc_id"
    )
    assert clean_df.toPandas()["kept"].mean() > 0.9


def test_uninformative_ratings_log_warning_and_return_no_model(spark, caplog):
    docs_df = documents(spark, [(n, generate_text(n, 80)) for n in range(300)])
    assert (
        fit_grader(
            docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 5 = 0) AS grade")
        )
        is None
    )
    assert "300 ratings teach nothing" in caplog.text


def test_drops_documents_only_with_evidence_of_low_quality(spark):
    docs_df = documents(
        spark,
        [
            (
                n,
                (
                    generate_low_quality_text(n, 80)
                    if n % 4 == 0
                    else generate_text("one text", 80)
                ),
            )
            for n in range(200)
        ],
    )
    model = fit_grader(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 4 = 1) AS grade")
    )
    assert to_multiset(filter_by_grade(docs_df, model, 1), "doc_id") == Counter(
        (n,) for n in range(200) if n % 4
    )


def test_grader_predicts_grades_of_unrated_documents(spark, any_size):
    def make_text(n: int) -> str:
        return [
            generate_low_quality_text(n // 3, 80),
            f"{generate_text(n, 40)} Nitwit, you dolt! {generate_text(-n, 40)}",
            generate_text(n, 80),
        ][n % 3]

    docs_df = documents(
        spark,
        [
            *((n, make_text(n)) for n in [0, *range(450)]),
            *((None, text) for text in EDGE_CASE_TEXTS),
        ],
    )
    ratings = [(n, 1 + 2 * (n % 3)) for n in range(300)] + [
        (0, 5),
        (1, None),
        (None, 1),
        (999, 4),
    ]
    model = fit_grader(
        docs_df,
        create_local_df(spark, ratings, "doc_id bigint, grade int"),
        sample_rows=250,
    )
    graded_pdf = grade_documents(docs_df, model, min_grade=5).toPandas()
    unrated_pdf = graded_pdf[graded_pdf["doc_id"] >= 300]
    assert (
        model.grades.tolist() == [1, 3, 5]
        and graded_pdf["tail_probability"].between(0, 1).all()
    )
    assert (
        abs(unrated_pdf["expected_grade"] - (1 + 2 * (unrated_pdf["doc_id"] % 3))) < 1
    ).mean() > 0.95
    assert (unrated_pdf["kept"] == (unrated_pdf["doc_id"] % 3 == 2)).all()
    filtered_df = filter_by_grade(docs_df, model, min_grade=5)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == graded_pdf["kept"].sum()
    )


def test_grader_is_fitted_on_executor_and_matches_local_fit(spark, monkeypatch):
    texts = [
        generate_low_quality_text(n, 80) if n % 4 == 0 else generate_text(n, 80)
        for n in range(120)
    ]
    expected = fit_ordinal(
        *hashed_features(pa.array(texts)), np.sign(np.arange(120) % 4), 0.01
    )
    driver_pid = os.getpid()

    def fit_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("The sample reached the calling process.")
        return fit_ordinal(*args)

    monkeypatch.setattr(classifier, "fit_ordinal", fit_on_executor_only)
    docs_df = documents(spark, list(enumerate(texts)))
    model = fit_grader(
        docs_df,
        docs_df.selectExpr("doc_id", "int(doc_id % 4 > 0) AS grade"),
        penalty=0.01,
    )
    for name, values in vars(expected).items():
        np.testing.assert_allclose(getattr(model, name), values, atol=1e-6, strict=True)


def test_empty_or_single_class_ratings_return_no_model(spark):
    docs_df = documents(spark, [(1, None), (2, "text")])
    schema = "doc_id bigint, grade int"
    assert fit_grader(docs_df, create_local_df(spark, [], schema)) is None
    assert to_multiset(grade_documents(docs_df, None, 1)) == Counter(
        [(1, None, None, True), (2, None, None, True)]
    )
    for only_grade in (0, 2):
        assert (
            fit_grader(
                docs_df,
                create_local_df(spark, [(1, only_grade), (2, only_grade)], schema),
            )
            is None
        )
    assert filter_by_grade(docs_df.limit(0), None, 2).count() == 0


def test_sample_corpus_accuracy_on_held_out_labels(spark, medium_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.where("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    rule_results, grade_results = queries.quality_rules(
        spark, str(tmp_path)
    ), queries.quality_grades(spark, str(tmp_path))
    expected_counts = Counter(
        (row.doc_id, *plain_counts(row.text)) for row in docs_df.collect()
    )
    assert (
        to_multiset(rule_results, "doc_id", *STATISTIC_COLUMNS[:5]) == expected_counts
    )
    rule_results, grade_results = (
        df.join(labels_df, "doc_id").toPandas() for df in (rule_results, grade_results)
    )
    assert (rule_results["kept"] == (rule_results["quality"] == 1))[
        ~rule_results["base_failed"]
    ].mean() > 0.97
    assert (
        grade_results["kept"]
        == ((grade_results["quality"] == 1) & (grade_results["toxic"] == 0))
    ).mean() > 0.97
    rule_results, grade_results = (
        pdf[pdf["doc_id"] % 4 == 0] for pdf in (rule_results, grade_results)
    )
    assert (rule_results["kept"] == (rule_results["quality"] == 1))[
        ~rule_results["base_failed"]
    ].mean() > 0.95
    assert (
        grade_results["kept"]
        == ((grade_results["quality"] == 1) & (grade_results["toxic"] == 0))
    ).mean() > 0.93
