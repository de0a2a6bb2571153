"""Jobs that merge uploaded files into stored copies of the source tables.

A stored table contains the data folder's current rows with all uploads so far applied. If the source table has changed
since the last run, the stored table is rebuilt from it first. Every step commits atomically, so an interrupted job
leaves the table consistent and is safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import merging, purchases, uploads
from segmentry.operators.common.sizing import as_lookup, materialize
from segmentry.plans.concurrency import side_by_side
from segmentry.plans.files.ingest import get_checked_uploads, load_uploads
from segmentry.sources.folders import job_folder
from segmentry.sources.schemas import COURSES, ENROLLMENTS, LEARNERS, TableSpec
from segmentry.sources.stored import KeyedTable, StoredTable
from segmentry.sources.tables import Tables


def upsert_learners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded user files into the stored learners, keeping the latest version, and report the changes."""
    tables = Tables(spark, data_dir)
    merged = _upsert(
        tables, LEARNERS, _read_uploaded_rows(tables, LEARNERS), "user_id", output_dir
    )
    record = F.struct(*tables.learners.columns)
    change_kind = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == record, "unchanged")
        .otherwise("updated")
    )
    return merged.join(
        tables.learners.select("user_id", record.alias("before")), "user_id", "left"
    ).select(
        *tables.learners.columns,
        F.col("upload_id").alias("source_upload_id"),
        change_kind.alias("change_kind"),
    )


def upsert_courses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded catalogue files into the stored courses and report previous and current ratings."""
    tables = Tables(spark, data_dir)
    uploaded = materialize(_read_uploaded_rows(tables, COURSES))
    previous_ratings = tables.courses.selectExpr(
        "course_id", "course_rating AS previous_rating", "false AS is_new"
    )
    return (
        _upsert(tables, COURSES, uploaded, "course_id", output_dir)
        .select(*tables.courses.columns)
        .join(previous_ratings, "course_id", "left")
        .join(
            uploaded.groupBy("course_id").agg(F.count("*").alias("versions_seen")),
            "course_id",
            "left",
        )
        .fillna({"is_new": True, "versions_seen": 0})
    )


def merge_new_enrollments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate uploaded purchases against the stored log, then append and return the new ones."""
    tables = Tables(spark, data_dir)
    new_purchases, _ = _append_new_purchases(
        tables, _read_uploaded_rows(tables, ENROLLMENTS), output_dir
    )
    return new_purchases


def merge_all_uploads(tables: Tables, folder: str) -> Tables:
    """Merge the uploads for all three inputs, report invalid files and lines, and return the stored tables."""

    def load_and_upsert(spec: TableSpec, key: str) -> DataFrame:
        merged = _upsert(tables, spec, load_uploads(tables, spec, folder), key, folder)
        return merged.select(*(field.name for field in spec.fields))

    learners, courses, (_, enrollments) = side_by_side(
        tables.spark,
        lambda: load_and_upsert(LEARNERS, "user_id"),
        lambda: as_lookup(load_and_upsert(COURSES, "course_id")),
        lambda: _append_new_purchases(
            tables, load_uploads(tables, ENROLLMENTS, folder), folder
        ),
    )
    return tables.replacing(learners=learners, courses=courses, enrollments=enrollments)


def _append_new_purchases(
    tables: Tables, uploaded: DataFrame, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Append the purchases that are not yet stored, and return them along with the full stored log."""
    target = StoredTable(tables.spark, _stored_path(tables, ENROLLMENTS, output_dir))
    source = tables.enrollments
    dedup_keys = ["user_id", "course_id", "enrolled_on", "amount"]
    base = merging.with_null_provenance(source, uploaded)

    def get_new_purchases(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        new_rows = merging.get_new_rows(
            purchases.with_purchase_date(existing), incoming, dedup_keys
        )
        return new_rows.selectExpr(
            "*", "string(enrolled_on) AS transaction_date", "uploaded_at AS received_at"
        )

    if target.version is None:
        target.replace(base)
    elif not merging.has_same_rows(source, target.read().filter("upload_id IS NULL")):
        appended = purchases.with_purchase_date(
            target.read().filter("upload_id IS NOT NULL")
        )
        target.replace(
            base.unionByName(get_new_purchases(source, appended).select(*base.columns))
        )
    new_purchases = materialize(get_new_purchases(target.read(), uploaded))
    target.append(new_purchases.select(*base.columns))
    return new_purchases.select(
        "upload_id", "line_no", *dedup_keys, "times_seen"
    ), target.read().select(*source.columns)


def _read_uploaded_rows(tables: Tables, spec: TableSpec) -> DataFrame:
    return uploads.to_typed_rows(
        uploads.parse_data_lines(get_checked_uploads(tables, spec)), spec
    )


def _stored_path(tables: Tables, spec: TableSpec, output_dir: str | None) -> str:
    return f"{job_folder(tables.spark, output_dir, 'merge')}/stored_{spec.name}"


def _upsert(
    tables: Tables,
    spec: TableSpec,
    uploaded: DataFrame,
    key: str,
    output_dir: str | None,
) -> DataFrame:
    """Upsert only the rows that are new or supersede their stored version, and return the full table."""
    target = KeyedTable(tables.spark, _stored_path(tables, spec, output_dir), [key])
    source = merging.with_null_provenance(tables.read(spec), uploaded)
    if target.version is None:
        target.replace(source)
    else:
        overrides = target.read().filter("upload_id IS NOT NULL")
        source_only = source.join(as_lookup(overrides.select(key)), key, "left_anti")
        if not merging.has_same_rows(
            source_only, target.read().filter("upload_id IS NULL")
        ):
            target.replace(source_only.unionByName(overrides))
    target.upsert(
        merging.get_rows_to_upsert(target.read(), uploaded, key), target.version + 1
    )
    return target.read()
