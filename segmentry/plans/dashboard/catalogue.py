"""Course catalogue statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import profiling
from segmentry.sources.tables import Tables


def courses_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue courses per category, including courses with no purchases."""
    return profiling.value_counts(
        Tables(spark, data_dir).courses, "course_category", "course_count"
    )


def courses_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue courses per level, including courses with no purchases."""
    return profiling.value_counts(
        Tables(spark, data_dir).courses, "course_level", "course_count"
    )


def rating_histogram_by_type(
    spark: SparkSession, data_dir: str, bins: int = 15
) -> DataFrame:
    """Compute a rating histogram per course type, using the same bins for all types."""
    return profiling.histogram(
        Tables(spark, data_dir).courses,
        "course_rating",
        bins,
        "course_count",
        ["course_type"],
    )


def category_course_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each category to its sorted course ids."""
    return (
        Tables(spark, data_dir)
        .courses.filter(F.col("course_category").isNotNull())
        .groupBy("course_category")
        .agg(
            F.count("*").alias("course_count"),
            F.sort_array(F.collect_list("course_id")).alias("course_ids"),
        )
    )
