"""CSV exports for downstream jobs and other teams."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.errors import UnsafeOutputError
from segmentry.operators import profiling
from segmentry.operators.clustering.naming import build_segment_table
from segmentry.operators.common.ordering import balanced_sort, with_row_number
from segmentry.operators.purchases import PURCHASE_COLUMNS
from segmentry.operators.simulation import simulate_purchases
from segmentry.plans.population import Population
from segmentry.sources.files import write_csv
from segmentry.sources.folders import qualify_path, job_folder
from segmentry.sources.publishing import publishing
from segmentry.sources.schemas import ENROLLMENTS, SEGMENTS, UPLOADABLE_SPECS, TableSpec
from segmentry.sources.segments import publish_segments
from segmentry.sources.tables import Tables

log = logging.getLogger(__name__)


def export_segment_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the segment table for the current cluster labels as ``segments.csv``, then read it back and return it."""
    population = Population(Tables(spark, data_dir))
    folder = job_folder(spark, output_dir, "export")
    publish_segments(
        build_segment_table(population.members, population.profiles), folder
    )
    return Tables(spark, folder).read_csv(SEGMENTS)


def export_sorted_enrollments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the whole log to ``transactions.csv``, ordered by user and date text within and across its files.

    The returned rows carry their position as ``row_no``.
    """
    sorted_enrollments = _sort_by_user_and_date(
        Tables(spark, data_dir).enrollments.select(*PURCHASE_COLUMNS)
    )
    _export_table(
        sorted_enrollments, ENROLLMENTS, job_folder(spark, output_dir, "export")
    )
    return with_row_number(sorted_enrollments, "row_no")


def export_input_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish learners, courses and enrollments as a CSV data folder that can be used for training.

    Returns the row count and null count of every exported column, computed by reading the files back.
    """
    tables = Tables(spark, data_dir)
    folder = job_folder(spark, output_dir, "export")
    _export_inputs(tables, folder)
    exported = {
        spec.name: Tables(spark, folder).read_csv(spec).drop("received_at")
        for spec in UPLOADABLE_SPECS
    }
    column_stats = profiling.null_counts(exported).join(
        profiling.table_shapes(exported), "table_name"
    )
    return column_stats.select("table_name", "column_name", "row_count", "null_count")


def simulate_enrollments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Generate a deterministic synthetic purchase log for all learners and publish a CSV data folder for training.

    Each learner is an explorer, a specialist or career-focused. The returned rows include this ``archetype`` as ground
    truth for evaluating a clustering; the written log omits it.
    """
    tables = Tables(spark, data_dir)
    simulated = _sort_by_user_and_date(
        simulate_purchases(tables.learners, tables.courses, seed)
    )
    _export_inputs(
        tables.replacing(enrollments=simulated),
        job_folder(spark, output_dir, "simulation"),
    )
    return simulated


def _sort_by_user_and_date(df: DataFrame) -> DataFrame:
    sort_keys = [
        F.asc_nulls_last(name)
        for name in ("user_id", "transaction_date", "course_id", "amount")
    ]
    return balanced_sort(df, sort_keys)


def _export_inputs(tables: Tables, folder: str) -> None:
    if qualify_path(tables.spark, folder) == qualify_path(
        tables.spark, tables.data_dir
    ):
        raise UnsafeOutputError(
            "Exporting a data folder into itself would hide its own tables."
        )
    with publishing(tables.spark, folder) as run_dir:
        for spec in UPLOADABLE_SPECS:
            _export_table(tables.inputs[spec.name], spec, run_dir)


def _export_table(df: DataFrame, spec: TableSpec, folder: str) -> None:
    csv_df = df.select(
        *(F.col(field.name).alias(field.csv_header) for field in spec.csv_fields)
    )
    row_count = write_csv(csv_df, folder, spec.csv_name)
    log.info(
        "Wrote %d rows and %d columns to %s/%s.",
        row_count,
        len(csv_df.columns),
        folder,
        spec.csv_name,
    )
