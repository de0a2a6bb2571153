"""Denormalized per-learner records that serve the explorer page without the segment table or the purchase log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import explorer
from segmentry.plans.population import current_cards
from segmentry.sources.folders import job_folder
from segmentry.sources.records import PublishedRecords, publish_records
from segmentry.sources.tables import Tables


def publish_learner_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each clustered learner's profile card and full purchase history, then read back and return the records.

    The history is ordered newest first and is empty for a learner with no purchases. Existing records are replaced in
    a single commit. Use ``learner_record`` to fetch one record, or pass the directory as ``records_dir`` to
    ``learner_profile`` and ``learner_history``.
    """
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir, "records")
    publish_records(
        explorer.build_record_pages(
            current_cards(tables), tables.enrollments, tables.courses
        ),
        job_dir,
    )
    return explorer.merge_record_pages(PublishedRecords(spark, job_dir).pages())


def learner_record(
    spark: SparkSession, data_dir: str, user_id: str | None
) -> DataFrame:
    """Return a learner's card and history from the records published in ``data_dir``, or no rows for an unknown id."""
    return explorer.merge_record_pages(
        PublishedRecords(spark, data_dir).pages_of(user_id)
    )
