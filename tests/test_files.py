"""Tests for reading, ingesting, merging and exporting files. The malformed CSV samples are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal

import pytest

from segmentry.errors import InvalidDataError, SchemaError, UnsafeOutputError
from segmentry.operators.common.sizing import create_local_df
from segmentry.plans.dashboard import pages
from segmentry.plans.exploration.inputs import data_quality_audit
from segmentry.plans.files import exports, ingest, merges
from segmentry.sources.files import read_csv, write_csv
from segmentry.sources.stored import KeyedTable, StoredTable
from segmentry.sources.tables import Tables
from tests import made_up
from tests.comparing import assert_same_table, run_reference_sql
from tests.stopping import stopped_while_writing


def test_csv_input_is_read_by_column_name(spark, tmp_path):
    (tmp_path / "courses.csv").write_bytes(
        "\ufeffCourseRating,Notes,CourseID,CourseLevel,CourseType,CourseCategory\r\n"
        '4.5,x,C1,Beginner,Free,"Art, ""Craft"""\r\n'
        "NaN,,C2,,Paid,None\r\n".encode()
    )
    assert sorted(Tables(spark, str(tmp_path)).courses.collect()) == [
        ("C1", 'Art, "Craft"', "Free", "Beginner", 4.5),
        ("C2", "None", "Paid", None, None),
    ]


@pytest.mark.parametrize("block_bytes", ["7", "1m"])
def test_quoted_line_breaks_are_preserved_with_mixed_line_endings_and_file_splits(
    spark, tmp_path, request, block_bytes
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    (tmp_path / "users.csv").write_bytes(
        b'UserID,UserName\r\nU1,"a\nb"\r\nU2,x\nU3,y\n\n"U\n4","1\r\n\n""2"",\n3"'
    )
    df = read_csv(
        spark, f"{tmp_path}/users.csv", {"UserID": "string", "UserName": "string"}
    )
    assert sorted(df.collect()) == [
        ("U\n4", '1\r\n\n"2",\n3'),
        ("U1", "a\nb"),
        ("U2", "x"),
        ("U3", "y"),
    ]


@pytest.mark.parametrize(
    "lines", ['U1,"a\nU2,b', 'U1,"5 disk\nU2",3 disk', 'U1,"a\nb"\nU2,x,y']
)
def test_csv_rows_are_never_merged_silently(spark, tmp_path, lines):
    (tmp_path / "users.csv").write_text(f"UserID,UserName\n{lines}\n")
    with pytest.raises(InvalidDataError, match="users.csv"):
        read_csv(spark, f"{tmp_path}/users.csv", {"UserID": "string"})


def test_csv_ages_accept_decimal_notation(spark, tmp_path):
    (tmp_path / "users.csv").write_text(
        "UserID,UserName,Age,Gender,Email\nU1,,25.0,,\nU2,,30,,\nU3,,old,,\n"
    )
    ages_df = Tables(spark, str(tmp_path)).learners.select("user_id", "age")
    assert dict(ages_df.collect()) == {"U1": 25, "U2": 30, "U3": None}


def test_edge_case_strings_and_numbers_round_trip_through_csv(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-300, 123456789.123456789, -0.0, None]
    rows = [
        (name, number, name)
        for name in made_up.EDGE_CASE_NAMES
        if name
        for number in numbers
    ]
    df = create_local_df(spark, rows, "first string, number double, last string")
    assert write_csv(df, str(tmp_path), "odd.csv") == len(rows)
    assert set(
        read_csv(spark, f"{tmp_path}/odd.csv", dict(df.dtypes)).collect()
    ) == set(rows)


def test_output_never_overwrites_files_not_written_by_a_job(spark, tmp_path):
    (tmp_path / "mine.csv").write_text("precious")
    with pytest.raises(UnsafeOutputError):
        write_csv(spark.range(1), str(tmp_path), "mine.csv")
    assert (tmp_path / "mine.csv").read_text() == "precious"


def test_export_rejects_input_directory_as_output(spark, example_dir):
    with pytest.raises(UnsafeOutputError):
        exports.export_input_tables(spark, example_dir, f"file:{example_dir}/")


def test_ingest_loads_quarantines_or_rejects_every_record(spark, tmp_path):
    text = (
        'Amount,"UserID",CourseID,TransactionDate,UserID\r\n'
        "12.5,U1,C1,2024-02-29,ignored\r\n"
        "\r\n"
        '"1,249.00","U ""2""","",29/02/2024,\n'
        '1,"U3,C1,2024-01-01,\n'
        "1,U4,C1\n"
        '1,U"5,C1,2024-01-01,'
    )
    uploaded_at = datetime(2025, 1, 1)
    uploads = [
        (7, "transactions.csv", uploaded_at, text),
        (8, "transactions.csv", uploaded_at, "UserID,Amount\nU1,2"),
    ]
    data_dir = made_up.write_tables(tmp_path, {"csv_uploads": uploads})
    output_dir = tmp_path / "out"

    assert sorted(
        ingest.ingest_enrollment_files(spark, data_dir, str(output_dir)).collect()
    ) == [
        (7, 2, "U1", "C1", date(2024, 2, 29), Decimal("12.50")),
        (7, 4, 'U "2"', None, None, None),
    ]
    quarantine_df = spark.read.parquet(
        f"{output_dir}/uploaded_enrollments/quarantine.parquet"
    )
    assert sorted(
        quarantine_df.select("upload_id", "line_no", "problem").collect()
    ) == [
        (7, 5, "broken quoting"),
        (7, 6, "wrong field count"),
        (7, 7, "broken quoting"),
    ]
    rejected_df = spark.read.parquet(
        f"{output_dir}/uploaded_enrollments/rejected_files.parquet"
    )
    assert rejected_df.collect() == [
        (8, "transactions.csv", ["CourseID", "TransactionDate"])
    ]
    with pytest.raises(
        SchemaError, match=r"transactions.csv \(upload 8\) .* CourseID, TransactionDate"
    ):
        ingest.upload_schema_check(spark, data_dir, strict=True)


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    name = 'a "b", ' * 100_000
    text = 'UserID,UserName,Age,Gender,Email\nU1,"{}",30,,'.format(
        name.replace('"', '""')
    )
    data_dir = made_up.write_tables(
        tmp_path, {"csv_uploads": [(1, "users.csv", datetime(2025, 1, 1), text)]}
    )
    assert ingest.ingest_learner_files(spark, data_dir).first().user_name == name


def test_strict_audit_reports_invalid_date(spark, example_dir, tmp_path):
    assert data_quality_audit(spark, example_dir, strict=True).count() == 15
    dataset = made_up.make_worked_example()
    dataset["enrollments"].append(
        ("U1", "I1", "2024-02-30", None, datetime(2024, 3, 1))
    )
    with pytest.raises(InvalidDataError, match="2024-02-30"):
        data_quality_audit(spark, made_up.write_tables(tmp_path, dataset), strict=True)


@pytest.mark.parametrize("job", [merges.upsert_learners, merges.upsert_courses])
def test_upserts_are_crash_safe_order_independent_and_idempotent(
    spark, odd_dir, tmp_path, job
):
    dataset = made_up.generate_edge_case_platform()
    output_dir = str(tmp_path / "out")
    sorted_uploads = sorted(dataset["csv_uploads"], key=lambda upload: upload[2])
    newer_dir = made_up.write_tables(
        tmp_path / "newer", {**dataset, "csv_uploads": sorted_uploads[25:]}
    )
    older_dir = made_up.write_tables(
        tmp_path / "older", {**dataset, "csv_uploads": sorted_uploads[:25]}
    )
    expected = run_reference_sql(odd_dir, job.__name__)

    job(spark, newer_dir, output_dir)
    with stopped_while_writing("/v2_"):
        job(spark, older_dir, output_dir)
    value_columns = expected.column_names[:6]
    assert_same_table(
        job(spark, older_dir, output_dir).select(value_columns),
        expected.select(value_columns),
    )
    assert_same_table(job(spark, odd_dir, output_dir), expected)


def test_new_purchases_are_appended_exactly_once(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path)
    stored_table = StoredTable(spark, f"{tmp_path}/stored_enrollments")
    enrollments_df = Tables(spark, odd_dir).enrollments
    with stopped_while_writing("/v1_"):
        merges.merge_new_enrollments(spark, odd_dir, output_dir)
    assert_same_table(
        stored_table.read().select(enrollments_df.columns), enrollments_df
    )

    new_df = merges.merge_new_enrollments(spark, odd_dir, output_dir)
    assert (
        not new_df.isEmpty()
        and merges.merge_new_enrollments(spark, odd_dir, output_dir).isEmpty()
    )
    appended_df = new_df.selectExpr(
        "user_id", "course_id", "string(enrolled_on)", "amount"
    )
    assert_same_table(
        stored_table.read().select(enrollments_df.columns[:-1]),
        enrollments_df.drop("received_at").union(appended_df),
    )


@pytest.mark.usefixtures("as_if_large")
def test_sorted_export_is_ordered_within_and_across_files(spark, odd_dir, tmp_path):
    sorted_df = (
        exports.export_sorted_enrollments(spark, odd_dir, str(tmp_path))
        .orderBy("row_no")
        .drop("row_no")
    )
    part_files = sorted((tmp_path / "transactions.csv").glob("part-*"))
    written_rows = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["UserID", "CourseID", "TransactionDate", "Amount"]
        written_rows += rows
    assert len(part_files) > 1
    assert written_rows == [
        ["" if value is None else str(value) for value in row]
        for row in sorted_df.collect()
    ]


def test_keyed_table_is_consistent_across_compactions_and_replayed_versions(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"], compact_after=2)
    expected = {}
    for version in range(5):
        update = {version % 3: version, 9: -version}
        for values in (update, {0: 999}):
            table.upsert(
                create_local_df(spark, values.items(), "key int, value int"), version
            )
        expected |= update
        assert sorted(table.read().collect()) == sorted(expected.items())
