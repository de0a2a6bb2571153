"""Compare the CSV reader with Python's csv module on deliberately messy synthetic files."""

import csv
import io
import random
from collections import Counter

import pytest

from segmentry.errors import InvalidDataError, SchemaError
from segmentry.sources.files import read_csv

COLUMN_TYPES = {"id": "string", "name": "string", "age": "string"}


@pytest.fixture(params=["whole files", "tiny splits"])
def any_splits(spark, request):
    if request.param == "tiny splits":
        spark.conf.set("spark.sql.files.maxPartitionBytes", "41")
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def generate_messy_csv(rng, num_records, quoted_tokens):
    def generate_field():
        unquoted = "".join(
            rng.choices(["a", "é", " ", '"', '""'], k=rng.randrange(4))
        ).lstrip('"')
        quoted = "".join(rng.choices(quoted_tokens, k=rng.choice([0, 1, 2, 3, 4, 40])))
        return rng.choice([unquoted, unquoted, f'"{quoted}"', f'"{quoted}"{unquoted}'])

    lines = [
        'id,"name",age',
        *(",".join(generate_field() for _ in COLUMN_TYPES) for _ in range(num_records)),
    ]
    text = "".join(
        line + rng.choice(["\n", "\n", "\r\n", "\r", "\n\n"]) for line in lines
    )
    return rng.choice(["", "\n"]) + rng.choice([text, text.rstrip("\r\n")])


@pytest.mark.parametrize(
    "line_breaks", [[], ["\n", "\n", "\r\n"]], ids=["single lines", "values span lines"]
)
def test_quote_handling_matches_python_csv_reader(
    spark, tmp_path, any_splits, line_breaks
):
    rng, expected = random.Random(3), Counter()
    for file_index in range(3):
        text = generate_messy_csv(
            rng,
            16 if any_splits == "tiny splits" else 2000,
            ["a", ",", '""', "\r", *line_breaks],
        )
        (tmp_path / f"{file_index}.csv").write_bytes(
            text.encode("utf-8-sig" if file_index else "utf-8")
        )
        _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected.update(tuple(value or None for value in row) for row in rows)
    assert Counter(read_csv(spark, str(tmp_path), COLUMN_TYPES).collect()) == expected


@pytest.mark.parametrize("other_row", ["U2,b,30", 'U2,"b\nc",30'])
def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, other_row):
    (tmp_path / "users.csv").write_text(
        f'id,name,age\nU1,Tom 5" tall,20\n{other_row}\nU3,3" disk,40\n'
    )
    df = read_csv(spark, f"{tmp_path}/users.csv", COLUMN_TYPES).filter("id <> 'U2'")
    assert sorted(df.collect()) == [
        ("U1", 'Tom 5" tall', "20"),
        ("U3", '3" disk', "40"),
    ]


@pytest.mark.parametrize("other_row", ["U2,b,30", 'U2,"b\nc",30'])
@pytest.mark.parametrize(("row", "width"), [("U1,Doe, Jane,20", 4), ("U1,Doe", 2)])
def test_wrong_field_count_raises_same_error_for_single_line_and_multiline_files(
    spark, tmp_path, other_row, row, width
):
    (tmp_path / "users.csv").write_text(f"id,name,age\n{other_row}\n{row}\n")
    with pytest.raises(
        InvalidDataError, match=f"users.csv has {width} fields instead of 3 at '{row}'"
    ):
        read_csv(spark, f"{tmp_path}/users.csv", COLUMN_TYPES)


def test_empty_files_header_only_files_and_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(SchemaError, match="lacks required columns"):
        read_csv(spark, str(tmp_path), COLUMN_TYPES)
    (tmp_path / "b.csv").write_text("id,name,age\n")
    assert read_csv(spark, str(tmp_path), COLUMN_TYPES).isEmpty()
    (tmp_path / "c.csv").write_text("name,id,age\nAda,U1,20\n")
    with pytest.raises(SchemaError, match="do not share one header"):
        read_csv(spark, str(tmp_path), COLUMN_TYPES)


def test_single_line_records_are_not_shuffled_or_materialized(spark, tmp_path, capsys):
    (tmp_path / "users.csv").write_text('id,name,age\nU1,"Doe, Jane",20\nU2,5",30\n')
    read_csv(spark, f"{tmp_path}/users.csv", COLUMN_TYPES).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan text") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )
