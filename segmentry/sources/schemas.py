"""Schemas of the platform's tables, including their CSV file names and headers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``csv_header`` names a required CSV column, and ``optional_header`` an optional one."""

    name: str
    data_type: str
    csv_header: str | None = None
    optional_header: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """An input table definition. The table is stored as ``<name>.parquet`` or, if ``csv_name`` is set, as CSV."""

    name: str
    fields: tuple[Field, ...]
    csv_name: str | None = None
    advice_if_missing: str = ""

    @property
    def csv_fields(self) -> tuple[Field, ...]:
        """The fields that are required in the table's CSV format."""
        return tuple(field for field in self.fields if field.csv_header)


LEARNERS = TableSpec(
    "learners",
    (
        Field("user_id", "string", "UserID"),
        Field("user_name", "string", "UserName"),
        Field("age", "int", "Age"),
        Field("gender", "string", "Gender"),
        Field("email", "string", "Email"),
    ),
    csv_name="users.csv",
)

COURSES = TableSpec(
    "courses",
    (
        Field("course_id", "string", "CourseID"),
        Field("course_category", "string", "CourseCategory"),
        Field("course_type", "string", "CourseType"),
        Field("course_level", "string", "CourseLevel"),
        Field("course_rating", "double", "CourseRating"),
    ),
    csv_name="courses.csv",
)

ENROLLMENTS = TableSpec(
    "enrollments",
    (
        Field("user_id", "string", "UserID"),
        Field("course_id", "string", "CourseID"),
        Field("transaction_date", "string", "TransactionDate"),
        Field("amount", "decimal(18,2)", "Amount"),
        Field("received_at", "timestamp_ntz", optional_header="ReceivedAt"),
    ),
    csv_name="transactions.csv",
)

# The segment table written by training also serves as the CSV source of the cluster labels.
LEARNER_CLUSTERS = TableSpec(
    "learner_clusters",
    (
        Field("user_id", "string", "user_id"),
        Field("cluster_id", "bigint", "cluster_id"),
    ),
    csv_name="segments.csv",
    advice_if_missing="Run the train_segments job first to produce the cluster labels.",
)

SEGMENTS = TableSpec(
    "segments",
    tuple(
        Field(name, data_type, name)
        for name, data_type in {
            "user_id": "string",
            "user_name": "string",
            "age": "int",
            "gender": "string",
            "cluster_id": "bigint",
            "segment_name": "string",
            "total_courses": "bigint",
            "total_categories": "bigint",
            "avg_spend": "double",
            "total_spend": "double",
            "avg_rating": "double",
            "diversity_score": "double",
            "depth_index": "double",
            "preferred_category": "string",
            "preferred_level": "string",
            "cadence_days": "double",
        }.items()
    ),
    csv_name=LEARNER_CLUSTERS.csv_name,
    advice_if_missing="Run the train_segments job first to produce the segment table.",
)

CSV_UPLOADS = TableSpec(
    "csv_uploads",
    (
        Field("upload_id", "bigint"),
        Field("file_name", "string"),
        Field("uploaded_at", "timestamp_ntz"),
        Field("csv_text", "string"),
    ),
)

DASHBOARD_REQUESTS = TableSpec(
    "dashboard_requests",
    (
        Field("request_id", "bigint"),
        Field("page_name", "string"),
        Field("user_id", "string"),
        Field("top_n", "int"),
        Field("requested_at", "timestamp_ntz"),
    ),
)

SAVED_SEARCHES = TableSpec(
    "saved_searches",
    (
        Field("search_id", "bigint"),
        Field("search_by", "string"),
        Field("search_text", "string"),
    ),
)

UPLOADABLE_SPECS = (LEARNERS, COURSES, ENROLLMENTS)
