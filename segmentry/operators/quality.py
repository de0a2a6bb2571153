"""Data quality checks that count the rows training would silently drop, fill with defaults or double-count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.numbers import sum_counts
from segmentry.operators import purchases
from segmentry.operators.common.sizing import materialize
from segmentry.operators.features import LEVEL_DEPTH
from segmentry.operators.profiling import union_all


def run_quality_checks(
    learners_df: DataFrame,
    courses_df: DataFrame,
    enrollments_df: DataFrame,
    clusters_df: DataFrame,
) -> DataFrame:
    """Return one row per table and check, with the failing and total row counts."""
    failure_counts_df = _count_failures_per_buyer(enrollments_df, courses_df)
    registered_df = learners_df.select("user_id", F.lit(True).alias("is_registered"))
    is_unknown_user = F.col("user_id").isNotNull() & F.isnull("is_registered")

    enrollment_report_df = _build_check_report(
        "enrollments",
        failure_counts_df.join(registered_df, "user_id", "left"),
        {
            **{
                name: sum_counts(name)
                for name in failure_counts_df.columns
                if name not in ("user_id", "rows")
            },
            "unknown_user": sum_counts(F.when(is_unknown_user, F.col("rows"))),
        },
        total_rows=sum_counts("rows"),
    )
    learner_report_df = _build_check_report(
        "learners",
        learners_df.join(failure_counts_df, "user_id", "left").join(
            clusters_df, "user_id", "left"
        ),
        {
            "missing_age": F.count_if(F.isnull("age")),
            "no_enrollment": F.count_if(F.isnull("rows")),
            "no_cluster": F.count_if(F.isnull("cluster_id")),
        },
    )
    course_report_df = _build_check_report(
        "courses",
        courses_df,
        {
            "missing_category": F.count_if(F.isnull("course_category")),
            "missing_rating": F.count_if(F.isnull("course_rating")),
            "unknown_level": F.count("*")
            - F.count_if(F.col("course_level").isin(*LEVEL_DEPTH)),
        },
    )
    cluster_report_df = _build_check_report(
        "learner_clusters",
        clusters_df.join(registered_df, "user_id", "left"),
        {"unknown_user": F.count_if(is_unknown_user)},
    )
    return union_all(
        [enrollment_report_df, learner_report_df, course_report_df, cluster_report_df]
    )


def _count_failures_per_buyer(
    enrollments_df: DataFrame, courses_df: DataFrame
) -> DataFrame:
    """Count failing rows per user id, including null. The log is scanned once, and later joins get unique user ids."""
    checks = {
        "missing_user": F.isnull("user_id"),
        "missing_course": F.isnull("course_id"),
        "unknown_course": F.col("course_id").isNotNull() & ~F.col("in_catalog"),
        "undated": F.isnull("enrolled_on"),
        "missing_amount": F.isnull("amount"),
        "negative_amount": F.col("amount") < 0,
    }
    deduplicated_df = enrollments_df.groupBy(*purchases.PURCHASE_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    return materialize(
        purchases.enrich_purchases(deduplicated_df, courses_df)
        .groupBy("user_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(F.col("copies") - 1).alias("repeated"),
            *(
                F.sum(F.when(is_failing, F.col("copies"))).alias(name)
                for name, is_failing in checks.items()
            ),
        )
    )


def _build_check_report(
    table_name: str,
    df: DataFrame,
    failure_counts: Mapping[str, Column],
    total_rows: Column | None = None,
) -> DataFrame:
    total = (F.count("*") if total_rows is None else total_rows).alias("total_rows")
    return (
        df.agg(total, *(count.alias(name) for name, count in failure_counts.items()))
        .unpivot("total_rows", list(failure_counts), "check_name", "failing_rows")
        .select(
            F.lit(table_name).alias("table_name"),
            "check_name",
            "failing_rows",
            "total_rows",
        )
    )
