"""Streaming jobs that process dashboard requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.dates import month_index
from segmentry.operators.common.sizing import cached, materialize
from segmentry.operators.conversions import (
    find_affected_requests,
    to_events,
    attribute_purchases,
)
from segmentry.operators.explorer import RECOMMENDATIONS_PAGE
from segmentry.operators.recommending.serving import answer_requests
from segmentry.plans.recommendations.lists import build_current_recommender
from segmentry.sources.schemas import DASHBOARD_REQUESTS, ENROLLMENTS
from segmentry.sources.sorted_table import SortedTable
from segmentry.streaming.runner import AVAILABLE_NOW, TriggerSettings, StreamJob
from segmentry.streaming.state import deduplicate_stream


def stream_recommendation_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Serve each incoming recommendation request exactly once and append the response to the ``answers`` table."""
    job = StreamJob(
        spark, data_dir, output_dir, "recommendation_requests", trigger_settings
    )
    recommender = build_current_recommender(job.tables)
    answers_table = job.stored("answers")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        answers_df = answer_requests(recommender, materialize(batch_df)).selectExpr(
            "request_id",
            "user_id",
            "outcome",
            "entries.course_id AS course_ids",
            "entries.score AS scores",
        )
        answers_table.append(answers_df, batch_id)

    return job.run(
        deduplicate_stream(
            _stream_recommendation_requests(job).select(
                "request_id", "user_id", "top_n"
            )
        ),
        write_batch,
        answers_table,
    )


def stream_request_conversions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ``conversions`` table: requests followed within a week by a purchase from the same learner.

    Either side may arrive first and arbitrarily late, so both streams are persisted in the ``events`` table, sorted
    by month. Each batch recomputes only the requests it can affect and reads only the surrounding months.
    """
    job = StreamJob(
        spark, data_dir, output_dir, "request_conversions", trigger_settings
    )
    event_stream = to_events(
        _stream_recommendation_requests(job), job.stream(ENROLLMENTS)
    )
    conversions_table = job.keyed("conversions", ["request_id"])
    events_table = SortedTable(
        f"{job.folder}/events", _with_month(event_stream), "month"
    )

    def read_events_near(days_df: DataFrame) -> DataFrame:
        return events_table.read_near(_with_month(days_df)).drop("month")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            events_table.append(_with_month(batch_df), batch_id)
            conversions_table.upsert(
                attribute_purchases(
                    *find_affected_requests(batch_df, read_events_near)
                ),
                batch_id,
            )

    return job.run(event_stream, write_batch, conversions_table)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_index(F.col("day")))


def _stream_recommendation_requests(job: StreamJob) -> DataFrame:
    return job.stream(DASHBOARD_REQUESTS).filter(
        F.col("page_name") == RECOMMENDATIONS_PAGE
    )
