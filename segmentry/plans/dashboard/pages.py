"""Jobs for the dashboard's overview and analytics pages.

Segment panels are read from a published segment table if one exists; see :func:`load_stored_segments`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import revenue
from segmentry.operators.clustering.naming import segment_overview
from segmentry.operators.common.sizing import materialize
from segmentry.operators.profiling import to_metric_rows, union_all
from segmentry.plans.concurrency import side_by_side
from segmentry.plans.dashboard import catalogue, sales
from segmentry.plans.population import segment_profiles, load_stored_segments
from segmentry.sources.files import write_parquet
from segmentry.sources.folders import job_folder
from segmentry.sources.tables import Tables


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments_dir: str | None = None,
) -> DataFrame:
    """Return the overview page's KPIs as a single row.

    The page's other two panels are written to ``segment_sizes.parquet`` and ``recent_enrollments.parquet``.
    """
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir, "overview")

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    def write_segment_sizes() -> int:
        sizes = _segment_metrics(tables, segments_dir).select(
            "segment_name", "learner_count"
        )
        return write_parquet(sizes, job_dir, "segment_sizes.parquet").count()

    kpis = revenue.platform_totals(tables.enrollments).select(
        "total_revenue",
        "avg_amount",
        "active_learners",
        count_rows(tables.learners).alias("registered_learners"),
        count_rows(tables.courses).alias("course_count"),
        "enrollment_count",
    )
    segment_count, kpis, _ = side_by_side(
        spark,
        write_segment_sizes,
        lambda: materialize(kpis),
        lambda: write_parquet(
            revenue.recent_purchases(tables.enrollments),
            job_dir,
            "recent_enrollments.parquet",
        ),
    )
    return kpis.withColumn("segment_count", F.lit(segment_count).cast("bigint"))


def dashboard_analytics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments_dir: str | None = None,
) -> DataFrame:
    """Return the analytics page's segment, catalogue and revenue trend metrics, one row per panel and item.

    The ratings panel is written to ``rating_histogram.parquet``.
    """
    job_dir = job_folder(spark, output_dir, "analytics")

    def build_catalogue_and_revenue_panels() -> DataFrame:
        categories = catalogue.courses_by_category(spark, data_dir)
        levels = catalogue.courses_by_level(spark, data_dir)
        panels = [
            to_metric_rows(
                categories, "category_courses", "course_category", "course_count"
            ),
            to_metric_rows(levels, "level_courses", "course_level", "course_count"),
            to_metric_rows(
                sales.monthly_revenue(spark, data_dir),
                "monthly_revenue",
                "year_month",
                "revenue",
            ),
        ]
        return materialize(union_all(panels))

    segments, catalogue_and_revenue_panels, _ = side_by_side(
        spark,
        lambda: _segment_metrics(Tables(spark, data_dir), segments_dir),
        build_catalogue_and_revenue_panels,
        lambda: write_parquet(
            catalogue.rating_histogram_by_type(spark, data_dir),
            job_dir,
            "rating_histogram.parquet",
        ),
    )
    panels = [
        to_metric_rows(segments, "segment_learners", "segment_name", "learner_count"),
        to_metric_rows(segments, "segment_avg_spend", "segment_name", "avg_spend"),
        catalogue_and_revenue_panels,
    ]
    return union_all(panels).withColumnRenamed("topic", "panel")


def _segment_metrics(tables: Tables, segments_dir: str | None) -> DataFrame:
    segments = load_stored_segments(tables, segments_dir)
    return segment_profiles(tables) if segments is None else segment_overview(segments)
