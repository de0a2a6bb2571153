"""Demographics and feature statistics for registered learners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import profiling
from segmentry.operators.features import NUMERIC_FEATURES
from segmentry.plans.population import current_features
from segmentry.sources.tables import Tables


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return learner counts and percentages by raw (unnormalized) gender value."""
    return profiling.value_shares(
        Tables(spark, data_dir).learners, "gender", "learner_count"
    )


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of learner age."""
    return profiling.describe(Tables(spark, data_dir).learners, ["age"]).drop(
        "feature_name"
    )


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram of learner age, including implausible values."""
    return profiling.histogram(
        Tables(spark, data_dir).learners, "age", bins, "learner_count"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the nine numeric learner features, one row per ordered pair."""
    return profiling.correlations(
        current_features(Tables(spark, data_dir)), NUMERIC_FEATURES, "learner_count"
    )
