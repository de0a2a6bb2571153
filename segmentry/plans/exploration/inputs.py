"""Profiling and data quality checks for the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import profiling, purchases, quality
from segmentry.sources.tables import Tables


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column count of each input table."""
    return profiling.table_shapes(Tables(spark, data_dir).inputs)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the input tables."""
    return profiling.null_counts(Tables(spark, data_dir).inputs)


def table_previews(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first rows of each input table in key order, with each full row as JSON in ``row_text``."""

    def column_or_null(df: DataFrame, name: str) -> Column:
        return (
            F.col(name) if name in df.columns else F.lit(None).cast("string")
        ).alias(name)

    return profiling.union_all(
        profiling.preview(df, count).select(
            F.lit(name).alias("table_name"),
            "row_no",
            column_or_null(df, "user_id"),
            column_or_null(df, "course_id"),
            "row_text",
        )
        for name, df in Tables(spark, data_dir).inputs.items()
    )


def data_quality_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the rows that training would silently drop, fill with defaults or double-count.

    With ``strict``, any invalid date string fails the job.
    """
    tables = Tables(spark, data_dir)
    if strict:
        purchases.require_valid_dates(tables.enrollments)
    return quality.run_quality_checks(
        tables.learners, tables.courses, tables.enrollments, tables.clusters
    )
