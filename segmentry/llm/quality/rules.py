"""Quality rules: fixed limits on length and repetition, and an isolation forest over all rule statistics.

Texts are read only once. The forest is trained on a bounded sample of good documents, and its threshold is
calibrated on all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.common.batches import make_text_udf
from segmentry.llm.common.steps import (
    select_id_and_text,
    checkpoint_settings,
    select_typed_columns,
)
from segmentry.llm.quality.isolation_forest import IsolationForest
from segmentry.llm.quality.statistics import STATISTIC_COLUMNS, count_statistics
from segmentry.operators.common.matrices import to_matrix
from segmentry.operators.common.sampling import draw
from segmentry.operators.common.sizing import materialize

# Features are ratios. Smoothing the denominators stops a single unusual word from making a short text an outlier.
_FEATURE_EXPRESSIONS = (
    "n_symbols / (word_chars + 100)",
    "n_capitals / (word_chars + 100)",
    "n_marks / (word_chars + 100)",
    "(n_words + 20) / (word_chars + 100)",
    "n_dup_lines / (n_lines + 20)",
    "n_repeat_words / (n_words + 20)",
    "n_doubled_words / (n_words + 20)",
)
# Differences between ratios below this value are considered negligible.
_RESOLUTION = 0.01
_SCORE_BINS = 1000


@dataclass(frozen=True)
class AnomalyRule:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts from :func:`count_statistics` for every row, materialized for later steps.

    Other columns are ignored, and empty input gives an empty result. Each text is processed by a single task, which
    needs about 20 times its size in memory.
    """
    statistics_udf = make_text_udf(
        count_statistics, ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS)
    )
    counts_df = select_id_and_text(docs).select(
        "doc_id", statistics_udf("text").alias("counts")
    )
    with checkpoint_settings(docs.sparkSession):
        return materialize(counts_df.select("doc_id", "counts.*"))


def fit_anomaly_rule(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> AnomalyRule:
    """Fit a forest on at most ``sample_rows`` good documents and pick the threshold with the fewest misclassifications.

    ``labels`` has ``doc_id`` and ``quality``: 0 for bad, positive for good. Each document's lowest label is used, and
    null labels are ignored. Ties between thresholds are broken by taking the middle one. If either class is missing,
    the threshold cannot be calibrated and the rule rejects nothing.
    """
    valid_labels = select_typed_columns(
        labels, "The labels", doc_id="bigint", quality="double"
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") > 0).alias("is_good")
    )
    labelled = materialize(statistics.join(doc_labels, "doc_id"))
    good_docs = labelled.filter("is_good").withColumn(
        "ticket", F.xxhash64("doc_id", *STATISTIC_COLUMNS)
    )
    points = np.array(
        draw(good_docs, "ticket", sample_rows, seed).select(_features()).collect()
    )
    forest = IsolationForest.fit(
        points.reshape(-1, len(_FEATURE_EXPRESSIONS)), seed=seed
    )

    histogram = np.zeros((2, _SCORE_BINS + 2))
    score_bin = F.floor(_anomaly_score(forest) * _SCORE_BINS).alias("bin")
    for is_good, bin_index, count in (
        labelled.select("is_good", score_bin)
        .groupBy("is_good", "bin")
        .count()
        .collect()
    ):
        histogram[int(is_good), bin_index + 1] = count
    if not histogram.sum(axis=1).all():
        return AnomalyRule(forest, float("inf"))
    bad_below, good_below = histogram.cumsum(axis=1)
    errors = bad_below + good_below[-1] - good_below
    best_bins = np.flatnonzero(errors == errors.min())
    return AnomalyRule(forest, float(best_bins[len(best_bins) // 2] / _SCORE_BINS))


def apply_rules(
    statistics: DataFrame,
    rule: AnomalyRule,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``anomaly_score`` and ``kept`` (neither failed nor anomalous).

    Every row is evaluated, including duplicates and rows with a null id. Null and empty texts fail the length check.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    scored = statistics.withColumns(
        {"base_failed": failed, "anomaly_score": _anomaly_score(rule.forest)}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") < rule.threshold)
    )


def _features() -> Column:
    return F.array(*map(F.expr, _FEATURE_EXPRESSIONS))


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(points: pa.Array) -> pa.Array:
        return pa.array(forest.scores(to_matrix(points), _RESOLUTION))

    return F.arrow_udf(score, "double").asNondeterministic()(_features())
