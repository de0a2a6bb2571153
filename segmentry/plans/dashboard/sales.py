"""Revenue and demand metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import revenue
from segmentry.sources.tables import Tables


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by purchase month. Undated rows are grouped under a null month, so the total is complete."""
    monthly_sales = revenue.monthly_sales(Tables(spark, data_dir).enrollments)
    return monthly_sales.select("year_month", "revenue", "enrollment_count")


def category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per course category, ranked in ascending order."""
    tables = Tables(spark, data_dir)
    return revenue.category_demand(tables.enrollments, tables.courses)


def recent_enrollments(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` most recent purchases."""
    return revenue.recent_purchases(Tables(spark, data_dir).enrollments, count)


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of revenue and learner metrics over category, type and level, including all subtotals.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over: 4 for category, 2 for type and 1 for level.
    """
    tables = Tables(spark, data_dir)
    return revenue.drilldown(
        tables.enrollments,
        tables.courses,
        ["course_category", "course_type", "course_level"],
    )


def approx_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and category. A null month or category marks a total over that dimension."""
    tables = Tables(spark, data_dir)
    return revenue.estimate_active_learners(tables.enrollments, tables.courses)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the purchase amount by course type and category."""
    tables = Tables(spark, data_dir)
    return revenue.estimate_spend_quartiles(
        tables.enrollments, tables.courses, ["course_type", "course_category"]
    )
