"""Profiling reports for the current segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import profiling, revenue, timelines
from segmentry.operators.clustering import naming
from segmentry.operators.features import NUMERIC_FEATURES
from segmentry.plans.population import Population, segment_profiles
from segmentry.sources.files import write_csv
from segmentry.sources.folders import job_folder
from segmentry.sources.publishing import publishing
from segmentry.sources.tables import Tables


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's business name, based on its spend, diversity, depth and activity z-scores."""
    z_score_columns = (f"z_{rule.feature}" for rule in naming.NAMING_RULES)
    return segment_profiles(Tables(spark, data_dir)).select(
        "cluster_id", "segment_name", "learner_count", *z_score_columns
    )


def learner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table with the cluster id and segment name of every labelled account."""
    tables = Tables(spark, data_dir)
    segments = naming.with_segment_name(tables.clusters, segment_profiles(tables))
    return segments.select("user_id", "cluster_id", "segment_name")


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of registered learners per segment, largest first."""
    sizes = segment_profiles(Tables(spark, data_dir)).select(
        "cluster_id", "segment_name", "learner_count"
    )
    return sizes.orderBy(F.desc("learner_count"), "cluster_id")


def segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's mean spend per purchase, ascending. Members are weighted equally; non-buyers count as 0."""
    return (
        segment_profiles(Tables(spark, data_dir))
        .select("segment_name", "avg_spend")
        .orderBy("avg_spend")
    )


def segment_profile_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Each segment's size and mean features, also published as ``segment_profiles.csv``."""
    summary = naming.build_profile_summary(segment_profiles(Tables(spark, data_dir)))
    with publishing(spark, job_folder(spark, output_dir, "profiles")) as run_dir:
        write_csv(summary, run_dir, "segment_profiles.csv")
    return summary


def segment_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every numeric feature per cluster."""
    return profiling.describe(
        Population(Tables(spark, data_dir)).members, NUMERIC_FEATURES, by=["cluster_id"]
    )


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's monthly revenue, buyer count and share of the platform total."""
    tables = Tables(spark, data_dir)
    members = tables.clusters.join(tables.learners, "user_id", "left_semi")
    return revenue.segment_sales(
        tables.enrollments, naming.with_segment_name(members, segment_profiles(tables))
    )


def segment_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase retention per cluster, with cohorts defined by the quarter of first purchase."""
    tables = Tables(spark, data_dir)
    return timelines.cohort_retention(tables.enrollments, tables.clusters)
