"""Streaming jobs that build a deduplicated fact table and live metrics from purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.numbers import safe_divide, sum_counts, sum_money
from segmentry.operators import purchases, revenue
from segmentry.operators.common.sizing import as_lookup, cached
from segmentry.sources.schemas import ENROLLMENTS
from segmentry.sources.stored import StoredTable
from segmentry.streaming.runner import AVAILABLE_NOW, TriggerSettings, StreamJob
from segmentry.streaming.state import deduplicate_stream


def stream_enrollment_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate raw purchases, enrich them with date and course attributes, and append them to the ``facts`` table.

    Rows with a null ``user_id`` or ``course_id`` go to the ``quarantine`` table.
    """
    job = StreamJob(spark, data_dir, output_dir, "enrollment_ingest", trigger_settings)
    facts_table = job.stored("facts")
    quarantine_table = job.stored("quarantine")
    courses = job.tables.courses
    has_keys = F.col("user_id").isNotNull() & F.col("course_id").isNotNull()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_table.append(batch_df.filter(~has_keys), batch_id)
            enriched_df = purchases.enrich_purchases(batch_df.filter(has_keys), courses)
            columns = [
                *purchases.PURCHASE_COLUMNS,
                "enrolled_on",
                *purchases.COURSE_ATTRIBUTES,
            ]
            facts_table.append(enriched_df.select(columns), batch_id)

    enrollments = job.stream(ENROLLMENTS)
    new_purchases = deduplicate_stream(
        enrollments.filter(has_keys).select(*purchases.PURCHASE_COLUMNS)
    )
    return job.run(
        new_purchases.unionByName(
            enrollments.filter(~has_keys), allowMissingColumns=True
        ),
        write_batch,
        facts_table,
    )


def stream_dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Write the dashboard's purchase KPIs to the single-row ``kpis`` table after every micro-batch.

    The distinct buyer count is exact: each buyer is counted in the batch in which they first appear.
    """
    job = StreamJob(spark, data_dir, output_dir, "dashboard_kpis", trigger_settings)
    kpis_table = job.stored("kpis")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        kpis_df = _union_with_stored(batch_df, kpis_table).agg(
            sum_counts("enrollment_count").alias("enrollment_count"),
            sum_money("total_revenue").alias("total_revenue"),
            safe_divide(F.sum("total_revenue"), F.sum("priced_count")).alias(
                "avg_amount"
            ),
            sum_counts("active_learners").alias("active_learners"),
            F.max("last_received_at").alias("last_received_at"),
            sum_counts("priced_count").alias("priced_count"),
        )
        kpis_table.replace(kpis_df, batch_id)

    enrollments = job.stream(ENROLLMENTS)
    sales = enrollments.selectExpr(
        "1 AS enrollment_count",
        "amount AS total_revenue",
        "int(amount IS NOT NULL) AS priced_count",
        "received_at AS last_received_at",
    )
    new_buyers = deduplicate_stream(enrollments.select("user_id").dropna()).selectExpr(
        "1 AS active_learners"
    )
    return job.run(
        sales.unionByName(new_buyers, allowMissingColumns=True), write_batch, kpis_table
    ).drop("priced_count")


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``months`` table, restating closed months and reporting how much of each month arrived late."""
    job = StreamJob(spark, data_dir, output_dir, "monthly_revenue", trigger_settings)
    months_table = job.stored("months")
    return job.run(
        revenue.monthly_sales(job.stream(ENROLLMENTS)),
        months_table.replace,
        months_table,
        "complete",
    )


def stream_category_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``trend`` table: demand per category over a seven-day sliding window on arrival date."""
    job = StreamJob(spark, data_dir, output_dir, "category_trend", trigger_settings)
    trend_table = job.stored("trend")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        trend_table.replace(revenue.category_trend(batch_df), batch_id)

    daily_sales = revenue.daily_category_sales(
        job.stream(ENROLLMENTS), job.tables.courses
    )
    return job.run(daily_sales, write_batch, trend_table, "complete")


def stream_peer_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``popularity`` table: purchase counts per cluster and course.

    Each batch is pre-aggregated by buyer and course before joining the cluster labels, so hot keys cannot skew the join.
    """
    job = StreamJob(spark, data_dir, output_dir, "peer_popularity", trigger_settings)
    popularity_table = job.stored("popularity")
    clusters = job.tables.clusters

    def aggregate_popularity(df: DataFrame, group_column: str) -> DataFrame:
        return df.groupBy(group_column, "course_id").agg(
            F.sum("peer_popularity").alias("peer_popularity"),
            F.max("last_received_at").alias("last_received_at"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        clustered_df = clusters.join(
            as_lookup(aggregate_popularity(batch_df, "user_id")), "user_id"
        )
        popularity_table.replace(
            aggregate_popularity(
                _union_with_stored(clustered_df, popularity_table), "cluster_id"
            ),
            batch_id,
        )

    sales = job.stream(ENROLLMENTS).dropna(subset=["user_id", "course_id"])
    increments = sales.selectExpr(
        "user_id",
        "course_id",
        "1 AS peer_popularity",
        "received_at AS last_received_at",
    )
    return job.run(increments, write_batch, popularity_table)


def _union_with_stored(increments: DataFrame, totals_table: StoredTable) -> DataFrame:
    return (
        increments
        if totals_table.version is None
        else increments.unionByName(totals_table.read(), allowMissingColumns=True)
    )
