"""Jobs that validate uploaded CSV files and parse them into typed rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import uploads
from segmentry.operators.common.sizing import cached
from segmentry.plans.concurrency import side_by_side
from segmentry.sources.files import write_parquet
from segmentry.sources.folders import job_folder
from segmentry.sources.schemas import COURSES, ENROLLMENTS, LEARNERS, TableSpec
from segmentry.sources.tables import Tables

log = logging.getLogger(__name__)


def get_checked_uploads(tables: Tables, spec: TableSpec) -> DataFrame:
    """Return one dataset's uploads with their header validation results."""
    return uploads.with_header_check(
        tables.uploads.filter(F.col("file_name") == spec.csv_name), [spec]
    )


def upload_schema_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report which required columns each uploaded file contains. If ``strict``, fail when any are missing."""
    files = uploads.with_header_check(Tables(spark, data_dir).uploads)
    if strict:
        uploads.require_accepted(files)
    return uploads.column_report(files)


def ingest_enrollment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded transaction files. Invalid dates and amounts become null; malformed lines are quarantined."""
    return _ingest(Tables(spark, data_dir), ENROLLMENTS, output_dir)


def ingest_learner_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded user files. Names are preserved verbatim; malformed lines are quarantined."""
    return _ingest(Tables(spark, data_dir), LEARNERS, output_dir)


def ingest_course_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded catalogue files. Invalid ratings become null; malformed lines are quarantined."""
    return _ingest(Tables(spark, data_dir), COURSES, output_dir)


def load_uploads(tables: Tables, spec: TableSpec, output_dir: str | None) -> DataFrame:
    """Write a dataset's parsed rows, quarantined lines and rejected files, and return the parsed rows."""
    folder = f"{job_folder(tables.spark, output_dir, 'ingest')}/uploaded_{spec.name}"
    files = get_checked_uploads(tables, spec)
    with cached(uploads.parse_data_lines(files)) as lines:
        typed_rows, rejected_count, quarantined_count = side_by_side(
            tables.spark,
            lambda: write_parquet(
                uploads.to_typed_rows(lines, spec), folder, "rows.parquet"
            ),
            lambda: write_parquet(
                uploads.rejected_files(files), folder, "rejected_files.parquet"
            ).count(),
            lambda: write_parquet(
                uploads.malformed_lines(lines), folder, "quarantine.parquet"
            ).count(),
        )
    log.info(
        "%s: rejected %d files and quarantined %d lines.",
        spec.csv_name,
        rejected_count,
        quarantined_count,
    )
    return typed_rows


def _ingest(tables: Tables, spec: TableSpec, output_dir: str | None) -> DataFrame:
    return load_uploads(tables, spec, output_dir).drop("uploaded_at")
