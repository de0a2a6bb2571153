"""Cluster profiling and rule-based assignment of business-friendly segment names."""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.common.sizing import collect_bounded, create_local_df
from segmentry.operators.features import FEATURES, LEARNER_DETAILS, NUMERIC_FEATURES

SEGMENT_TABLE_COLUMNS = (*LEARNER_DETAILS, "cluster_id", "segment_name", *FEATURES)


class NamingRule(NamedTuple):
    """Assigns ``segment_name`` to the unnamed cluster with the highest (or ``lowest``) mean of ``feature``."""

    segment_name: str
    feature: str
    lowest: bool = False


# The published segment names, in priority order.
NAMING_RULES = (
    NamingRule("Premium / Career-Focused Learners", "avg_spend"),
    NamingRule("Explorers (Multi-Category Learners)", "diversity_score"),
    NamingRule("Deep Specialists", "depth_index"),
    NamingRule("Casual / Low-Engagement Learners", "total_courses", lowest=True),
)
FALLBACK_NAME = "Balanced Learners (Segment {})"
PREMIUM, EXPLORERS, SPECIALISTS = (rule.segment_name for rule in NAMING_RULES[:3])


def _means_are_close(left: float, right: float) -> bool:
    """Check whether two means are equal up to the floating-point error caused by summation order."""
    return math.isclose(left, right, rel_tol=1e-12)


def assign_segment_names(
    means: Mapping[int, Mapping[str, float]], rules: Sequence[NamingRule] = NAMING_RULES
) -> dict[int, str]:
    """Assign each cluster a unique name based on its feature means. Ties go to the smallest cluster id."""
    unnamed_ids = sorted(means)
    names = {}
    for rule in rules[: len(unnamed_ids)]:
        values = [means[cluster_id][rule.feature] for cluster_id in unnamed_ids]
        best_value = min(values) if rule.lowest else max(values)
        best_index = next(
            index
            for index, value in enumerate(values)
            if _means_are_close(value, best_value)
        )
        names[unnamed_ids.pop(best_index)] = rule.segment_name
    return names | {
        cluster_id: FALLBACK_NAME.format(number)
        for number, cluster_id in enumerate(unnamed_ids, 1)
    }


def profile_segments(
    labelled_features: DataFrame, rules: Sequence[NamingRule] = NAMING_RULES
) -> DataFrame:
    """Return one row per ``cluster_id`` with its name, size, feature means and z-scores.

    For each feature used by a rule, a ``z_`` column holds the z-score of the cluster's mean among all cluster means.
    The input is scanned once, and the result is small enough to reuse and broadcast freely.
    """
    aggregated = labelled_features.groupBy("cluster_id").agg(
        F.count("*").alias("learner_count"),
        *(F.avg(name).alias(name) for name in NUMERIC_FEATURES),
    )
    profiles = collect_bounded(aggregated, "clusters")
    names = assign_segment_names(
        {profile.cluster_id: profile.asDict() for profile in profiles}, rules
    )
    scores = {
        f"z_{rule.feature}": _z_scores([profile[rule.feature] for profile in profiles])
        for rule in rules
    }
    rows = [
        (names[profile.cluster_id], *profile, *z)
        for profile, *z in zip(profiles, *scores.values(), strict=True)
    ]
    double_fields = ", ".join(f"{name} double" for name in (*NUMERIC_FEATURES, *scores))
    schema = (
        f"segment_name string, cluster_id bigint, learner_count bigint, {double_fields}"
    )
    return create_local_df(labelled_features.sparkSession, rows, schema)


def _z_scores(values: Sequence[float]) -> list[float]:
    if not values or _means_are_close(min(values), max(values)):
        return [0.0] * len(values)
    mean = statistics.fmean(values)
    stddev = statistics.pstdev(values)
    return [(value - mean) / stddev for value in values]


def with_segment_name(
    df: DataFrame,
    profiles: DataFrame,
    cluster_col: str = "cluster_id",
    name_col: str = "segment_name",
) -> DataFrame:
    """Add each row's segment name, or null if it has none. Profiles are bounded in size, so they are broadcast."""
    names = profiles.select(
        F.col("cluster_id").alias(cluster_col), F.col("segment_name").alias(name_col)
    )
    return df.join(F.broadcast(names), cluster_col, "left")


def build_segment_table(labelled_features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the published table of learners with their segment and features."""
    return with_segment_name(labelled_features, profiles).select(*SEGMENT_TABLE_COLUMNS)


def build_profile_summary(profiles: DataFrame) -> DataFrame:
    """Build the published profile summary: each segment's size and feature means, rounded to two decimals."""
    # Round to six decimals first to remove summation-order error, so exact ties always round half to even.
    means = (
        (F.rint(F.rint(F.col(name) * 1e6) / 1e4) / 100).alias(name)
        for name in NUMERIC_FEATURES
    )
    return profiles.select("segment_name", *means, "learner_count")


def segment_overview(segments: DataFrame) -> DataFrame:
    """Return each segment's size and mean spend per purchase from a published segment table."""
    aggregations = F.count("*").alias("learner_count"), F.avg("avg_spend").alias(
        "avg_spend"
    )
    return segments.groupBy("segment_name").agg(*aggregations)
