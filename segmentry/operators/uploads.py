"""Validate and parse uploaded CSV files, which arrive as one row per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.errors import SchemaError
from segmentry.functions.csv_text import (
    cast_if_matches,
    field_value,
    parse_header,
    split_fields,
    split_lines,
)
from segmentry.functions.dates import parse_day
from segmentry.sources.schemas import UPLOADABLE_SPECS, Field, TableSpec

# Provenance of an uploaded row. Sorting by these columns, in this order, gives oldest to newest.
PROVENANCE_COLUMNS = ("uploaded_at", "upload_id", "line_no")

# Accepted number formats. Anything else, such as '4,5' or 'twenty', becomes null.
_NUMBER_FORMATS = {
    "age": r"[0-9]{1,3}",
    "course_rating": r"[0-9](?:\.[0-9]+)?",
    "amount": r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
}
_LINES_PER_CHUNK = 2000


def with_header_check(
    uploads: DataFrame, specs: Sequence[TableSpec] = UPLOADABLE_SPECS
) -> DataFrame:
    """Add header validation columns. All except ``width`` are null if the file name matches no table spec.

    ``required`` lists the dataset's columns, ``positions`` their 1-based indexes in the header, and ``missing``
    those absent from the header. A file is accepted if no required column is missing.
    """
    required_columns = F.coalesce(
        *(
            F.when(
                F.col("file_name") == spec.csv_name,
                F.lit([field.csv_header for field in spec.csv_fields]),
            )
            for spec in specs
        )
    )
    with_header = uploads.withColumns(
        {"header": parse_header(F.col("csv_text")), "required": required_columns}
    )
    return with_header.withColumns(
        {
            "width": F.size("header"),
            "positions": F.transform(
                "required", lambda name: F.array_position("header", name).cast("int")
            ),
            "missing": F.array_except("required", "header"),
        }
    ).drop("header")


def is_accepted() -> Column:
    """Return a predicate on header-checked files: true if accepted, false if rejected, null if unrecognized."""
    return F.array_size("missing") == 0


def column_report(files: DataFrame) -> DataFrame:
    """Report whether each required column is present, with one row per recognized file and column."""
    return files.withColumn("column_name", F.explode("required")).select(
        "upload_id",
        "file_name",
        "column_name",
        (~F.array_contains("missing", F.col("column_name"))).alias("is_present"),
        is_accepted().alias("file_accepted"),
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the header-checked files that are missing required columns."""
    return files.filter(~is_accepted()).select(
        "upload_id", "file_name", F.col("missing").alias("missing_columns")
    )


def require_accepted(files: DataFrame) -> None:
    """Raise ``SchemaError`` if any file is rejected, naming the first one and its missing columns."""
    first_rejected = rejected_files(files).orderBy("upload_id").first()
    if first_rejected is not None:
        missing = ", ".join(first_rejected.missing_columns)
        raise SchemaError(
            f"{first_rejected.file_name} (upload {first_rejected.upload_id}) lacks required columns: {missing}"
        )


def parse_data_lines(files: DataFrame) -> DataFrame:
    """Parse the non-empty data lines of accepted files into ``fields``, setting ``problem`` on malformed lines.

    Lines are repartitioned in chunks before parsing, so a very large file is not processed by a single task.
    """
    lines = (
        files.filter(is_accepted())
        .select(
            "*", F.posexplode(split_lines(F.col("csv_text"))).alias("index", "line")
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("line_no", F.col("index") + 1)
        .select(*PROVENANCE_COLUMNS, "file_name", "width", "positions", "line")
        .repartition("upload_id", F.expr(f"line_no div {_LINES_PER_CHUNK}"))
        .withColumn("fields", split_fields(F.col("line")))
    )
    parse_error = F.when(F.isnull("fields"), "broken quoting").when(
        F.size("fields") != F.col("width"), "wrong field count"
    )
    return lines.withColumn("problem", parse_error)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file, line number, raw text and parse error."""
    return lines.filter(F.col("problem").isNotNull()).select(
        "upload_id", "file_name", "line_no", "line", "problem"
    )


def to_typed_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert one dataset's well-formed lines to typed columns, preceded by the provenance columns."""
    valid_lines = lines.filter(
        (F.col("file_name") == spec.csv_name) & F.isnull("problem")
    )
    raw_values = (
        field_value(F.element_at("fields", F.col("positions")[index]))
        for index in range(len(spec.csv_fields))
    )
    return valid_lines.select(
        *PROVENANCE_COLUMNS, *map(_cast_field, spec.csv_fields, raw_values)
    )


def _cast_field(field: Field, text: Column) -> Column:
    if field.name == "transaction_date":
        return parse_day(text).alias("enrolled_on")
    if field.name in _NUMBER_FORMATS:
        return cast_if_matches(
            text, _NUMBER_FORMATS[field.name], field.data_type
        ).alias(field.name)
    return text.alias(field.name)


def ledger(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's outcome ('loaded', 'rejected' or 'ignored') and its loaded and malformed line counts."""
    line_counts = lines.groupBy("upload_id").agg(
        F.count_if(F.isnull("problem")).alias("loaded_lines"),
        F.count("problem").alias("malformed_lines"),
    )
    outcome = (
        F.when(is_accepted(), "loaded")
        .when(~is_accepted(), "rejected")
        .otherwise("ignored")
    )
    outcomes = files.select("upload_id", "file_name", outcome.alias("outcome"))
    return outcomes.join(line_counts, "upload_id", "left").fillna(
        {"loaded_lines": 0, "malformed_lines": 0}
    )
