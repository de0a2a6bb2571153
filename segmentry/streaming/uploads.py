"""Streaming ingestion of uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import uploads
from segmentry.operators.common.sizing import cached
from segmentry.sources.schemas import CSV_UPLOADS, UPLOADABLE_SPECS
from segmentry.streaming.runner import AVAILABLE_NOW, TriggerSettings, StreamJob


def stream_upload_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_settings: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Validate and load each uploaded file once, and record the outcome in the ``ledger`` table.

    Typed rows are appended to ``learners``, ``courses`` and ``enrollments``, and malformed lines to ``quarantine``.
    """
    job = StreamJob(spark, data_dir, output_dir, "upload_intake", trigger_settings)
    ledger_table = job.stored("ledger")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = uploads.with_header_check(batch_df)
        with cached(uploads.parse_data_lines(files_df)) as lines_df:
            for spec in UPLOADABLE_SPECS:
                job.stored(spec.name).append(
                    uploads.to_typed_rows(lines_df, spec).drop("uploaded_at"), batch_id
                )
            job.stored("quarantine").append(uploads.malformed_lines(lines_df), batch_id)
            ledger_table.append(uploads.ledger(files_df, lines_df), batch_id)

    return job.run(job.stream(CSV_UPLOADS), write_batch, ledger_table)
