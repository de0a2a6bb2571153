"""Run the full exploratory data analysis as a single job."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.numbers import avg_money, sum_money
from segmentry.operators import profiling, revenue
from segmentry.operators.clustering.naming import build_profile_summary
from segmentry.operators.common.sizing import materialize
from segmentry.operators.features import NUMERIC_FEATURES
from segmentry.operators.profiling import to_metric_rows
from segmentry.plans.concurrency import side_by_side
from segmentry.plans.exploration import learners
from segmentry.plans.population import Population
from segmentry.plans.segments.maps import segment_map
from segmentry.sources.files import write_csv, write_parquet
from segmentry.sources.folders import job_folder
from segmentry.sources.tables import Tables

_AGE_ITEMS = {
    "count": "value_count",
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    "25%": "p25",
    "50%": "p50",
    "75%": "p75",
    "max": "max_value",
}


def exploratory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return table shapes, null counts, and age, gender and revenue statistics, one row per topic and item.

    The data for each chart is written as Parquet, and the segment profiles as CSV.
    """
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir, "exploration")

    def write_chart(chart_job: Callable[[SparkSession, str], DataFrame]) -> None:
        write_parquet(
            chart_job(spark, data_dir), job_dir, f"{chart_job.__name__}.parquet"
        )

    revenue_aggs = {
        ("revenue", "total"): sum_money("amount"),
        ("revenue", "mean"): avg_money("amount"),
    }
    metrics = [
        _table_metrics(
            "learners", tables.learners, _null_counts("learners", tables.learners)
        ),
        _table_metrics("courses", tables.courses, {}),
        _table_metrics(
            "enrollments",
            tables.enrollments,
            _null_counts("enrollments", tables.enrollments) | revenue_aggs,
        ),
        to_metric_rows(
            profiling.value_counts(tables.learners, "gender", "count"),
            "gender",
            "gender",
            "count",
        ),
    ]
    _, metrics, age_metrics, *_ = side_by_side(
        spark,
        partial(_write_feature_charts, tables, job_dir),
        partial(materialize, profiling.union_all(metrics)),
        lambda: materialize(
            _row_as_metrics(learners.age_summary(spark, data_dir), "age", _AGE_ITEMS)
        ),
        partial(_write_sales_charts, tables, job_dir),
        partial(write_chart, learners.age_histogram),
        partial(write_chart, learners.gender_share),
    )
    return metrics.union(age_metrics)


def _null_counts(table_name: str, df: DataFrame) -> dict[tuple[str, str], Column]:
    return {
        ("nulls", f"{table_name}.{column}"): F.count_if(F.isnull(column))
        for column in df.columns
    }


def _table_metrics(
    table_name: str, df: DataFrame, extra_aggs: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Compute a table's shape and ``extra_aggs`` in a single pass, one row per topic and item."""
    aggs = {
        ("rows", table_name): F.count("*"),
        ("columns", table_name): F.lit(len(df.columns)),
        **extra_aggs,
    }
    entries = (
        F.struct(F.lit(topic), F.lit(item), value.cast("double"))
        for (topic, item), value in aggs.items()
    )
    return (
        df.agg(F.array(*entries).alias("all"))
        .select(F.inline("all"))
        .toDF("topic", "item", "metric_value")
    )


def _write_sales_charts(tables: Tables, folder: str) -> None:
    sales = revenue.monthly_sales(tables.enrollments, by=["course_id"])
    sales = materialize(
        sales.select("year_month", "course_id", "enrollment_count", "revenue")
    )
    monthly_totals = sales.groupBy("year_month").agg(
        sum_money("revenue").alias("revenue"),
        F.sum("enrollment_count").alias("enrollment_count"),
    )
    write_parquet(monthly_totals, folder, "monthly_revenue.parquet")
    write_parquet(
        revenue.category_demand_from_sales(sales, tables.courses),
        folder,
        "category_demand.parquet",
    )


def _write_feature_charts(tables: Tables, folder: str) -> None:
    population = Population(tables)

    def write_correlations() -> None:
        correlations = profiling.correlations(
            population.features, NUMERIC_FEATURES, "learner_count"
        )
        write_parquet(correlations, folder, "feature_correlations.parquet")

    def write_segments() -> None:
        coordinates, projection = segment_map(population)
        write_parquet(coordinates, folder, "pca_projection.parquet")
        write_parquet(
            projection.table(tables.spark), folder, "pca_explained_variance.parquet"
        )
        write_csv(
            build_profile_summary(population.profiles), folder, "segment_profiles.csv"
        )

    side_by_side(tables.spark, write_correlations, write_segments)


def _row_as_metrics(
    summary: DataFrame, topic: str, item_columns: Mapping[str, str]
) -> DataFrame:
    entries = (
        F.struct(F.lit(item).alias("item"), F.col(column).cast("double").alias("value"))
        for item, column in item_columns.items()
    )
    return to_metric_rows(
        summary.select(F.inline(F.array(*entries))), topic, "item", "value"
    )
