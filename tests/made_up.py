"""Small learning platform datasets for tests. All people, addresses and malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from segmentry.sources import schemas

PlatformTables = dict[str, list[tuple]]

TABLE_SPECS = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_NAMES = [
    *(
        None,
        "",
        " ",
        "None",
        "null",
        "  Padded  ",
        "Comma, Name",
        'Say "hi"',
        '"',
        '""',
        "#first",
        "back\\slash\\",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "ends in a break\n",
        "tab\t",
        "Zoë Quéñ",
        "Zoe\u0308",
        "Морана",
    ),
    *("\ufeffmarked", "𝒜stral", "long " * 1500),
]
INVALID_DATES = [
    *(
        None,
        "",
        "soon",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "01/02/2024",
        "2024-05",
        "2024-5-01",
    ),
    *(
        "2024-05-01 10:00",
        " 2024-05-01",
        "2024-05-01\n",
        "２０２４-05-01",
        "+2024-05-01",
    ),
]


def write_tables(base_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Append one new Parquet file to each given table under the base directory and return the directory's path."""
    for name, rows in tables.items():
        schema = pa.schema(
            [
                (field.name, _ARROW_TYPES[field.data_type])
                for field in TABLE_SPECS[name].fields
            ]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
        temp_path = base_dir / f"{name}.parquet" / ".arriving"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))
    return str(base_dir)


def make_purchase_row(
    user_id: str | None, course_id: str | None, day: str, amount: int | str | None = 0
) -> tuple:
    """Build an enrollment row received at noon on its purchase date."""
    received_at = datetime.fromisoformat(day) + timedelta(hours=12)
    return (
        user_id,
        course_id,
        day,
        None if amount is None else Decimal(amount),
        received_at,
    )


def make_worked_example() -> PlatformTables:
    """Build a dataset of six learners and five courses, small enough to verify by hand. U9 and I9 are orphan keys."""
    ages = (20, 30, 25, 40, 35, 44)
    genders = ("Female", "Male", "Other", "Female", "Male", "Female")
    return {
        "learners": [
            (f"U{n}", f"Name {n}", ages[n - 1], genders[n - 1], f"u{n}@x.example")
            for n in range(1, 7)
        ],
        "learner_clusters": [
            (f"U{n}", cluster_id) for n, cluster_id in enumerate((0, 0, 1, 1, 0, 2), 1)
        ],
        "courses": [
            ("I1", "Data", "Free", "Beginner", 4.0),
            ("I2", "Data", "Paid", "Advanced", 5.0),
            ("I3", "Web", "Paid", "Intermediate", 3.0),
            ("I4", "Cloud", "Certification", "Advanced", 4.5),
            ("I5", "Web", "Free", "Beginner", 4.0),
        ],
        "enrollments": [
            make_purchase_row("U1", "I3", "2024-01-01", 100),
            make_purchase_row("U1", "I1", "2024-01-11", 0),
            make_purchase_row("U2", "I2", "2024-01-05", 300),
            make_purchase_row("U2", "I2", "2024-02-04", 200),
            make_purchase_row("U3", "I4", "2024-04-01", 2000),
            make_purchase_row("U4", "I1", "2024-01-01", 0),
            make_purchase_row("U4", "I2", "2024-01-02", 400),
            make_purchase_row("U4", "I4", "2024-01-03", 3000),
            make_purchase_row("U4", "I9", "2024-01-06", 50),
            make_purchase_row("U6", "I1", "2024-02-01", 0),
            make_purchase_row("U6", "I2", "2024-02-02", 500),
            make_purchase_row("U6", "I3", "2024-02-03", 250),
            make_purchase_row("U6", "I4", "2024-02-04", 2500),
            make_purchase_row("U6", "I5", "2024-02-12", 0),
            make_purchase_row("U9", "I3", "2024-02-20", 150),
        ],
    }


def generate_edge_case_platform(seed: int = 1) -> PlatformTables:
    """Generate a dataset with nulls, ties, duplicates, orphan keys and malformed text.

    U000 is a hot key with a third of the enrollments and requests. U001 is enrolled in every course, U002 in every
    rated course, and the last ten learners have no purchases.
    """
    rng = random.Random(seed)
    genders = ["Male", "Female", "Female", "Other", "female ", "", None]
    learners = [
        (
            f"U{n:03}",
            EDGE_CASE_NAMES[n] if n < len(EDGE_CASE_NAMES) else f"Name {n}",
            rng.choice([None, 0, 120, *range(18, 40)]),
            rng.choice(genders),
            rng.choice([None, f"U{n}@X.EXAMPLE", f"a.b{n}@x.example", f"axb{n}+tag"]),
        )
        for n in range(90)
    ]
    # The last two categories sort differently by code point than by UTF-16 code unit.
    categories = [
        "Data",
        "Data",
        "data",
        "Web",
        "Web ",
        "Art, Craft",
        "None",
        "",
        None,
        "ﬁlm",
        "𝒜rt",
    ]
    courses = [
        (
            f"C{n:02}",
            rng.choice(categories),
            rng.choice(["Free", "Paid", "Paid", "Certification", None]),
            rng.choice(
                [
                    "Beginner",
                    "Intermediate",
                    "Advanced",
                    "Beginner",
                    "advanced",
                    "All Levels",
                    None,
                ]
            ),
            rng.choice([None, 1.0, 3.3, 4.1, 4.1, 4.25, 4.7, 5.0]),
        )
        for n in range(70)
    ]
    clusters = [
        (f"U{n:03}", rng.choice([-3, 0, 7, 7, 12, 2**40]))
        for n in range(95)
        if n % 9 != 8
    ]
    enrollments = _generate_edge_case_enrollments(rng, courses)
    return {
        "learners": learners,
        "courses": courses,
        "enrollments": enrollments,
        "learner_clusters": [*clusters, ("U008", 50), ("closed", 99)],
        "dashboard_requests": _generate_edge_case_requests(rng, enrollments),
        "saved_searches": _generate_edge_case_searches(),
        "csv_uploads": _generate_edge_case_uploads(rng, learners, courses, enrollments),
    }


def _generate_edge_case_enrollments(
    rng: random.Random, courses: list[tuple]
) -> list[tuple]:
    course_ids = [course[0] for course in courses]

    def make_row(user_id: str | None, course_id: str | None) -> tuple:
        day = datetime(2024, 6, 1) + timedelta(days=rng.randrange(0, 570, 6))
        date_str = (
            rng.choice([*INVALID_DATES, "0001-01-01", "1582-10-10"])
            if rng.random() < 0.12
            else day.date().isoformat()
        )
        amount = rng.choice(
            [None, *map(Decimal, ("0", "0", "19.99", "250", "-250", "7999.50"))]
        )
        return (
            user_id,
            course_id,
            date_str,
            amount,
            day + timedelta(hours=rng.choice([0, 0, 5, 23, 24 * 70])),
        )

    def sample_course_id() -> str | None:
        return rng.choice([None, "withdrawn", *course_ids, *course_ids[:6] * 12])

    buyer_ids = [None, "u003", "U092", *(f"U{n:03}" for n in range(3, 80))]
    rows = [make_row(rng.choice(buyer_ids), sample_course_id()) for _ in range(450)]
    rows += [make_row("U000", rng.choice(course_ids[:40])) for _ in range(300)]
    rows += [make_row("U001", course_id) for course_id in course_ids]
    rows += [make_row("U002", course[0]) for course in courses if course[4] is not None]
    rows += [("U091", None, None, None, datetime(2025, 10, 1))]
    rows += rng.sample(rows, 30) + [
        (*row[:4], row[4] + timedelta(days=40)) for row in rng.sample(rows, 30)
    ]
    rng.shuffle(rows)
    return rows


def _generate_edge_case_requests(
    rng: random.Random, enrollments: list[tuple]
) -> list[tuple]:
    rows = []
    for request_id in range(150):
        user_id, *_, received_at = rng.choice(enrollments)
        rows.append(
            (
                request_id,
                rng.choice(["recommendations"] * 4 + ["explorer"] * 2 + ["Explorer"]),
                rng.choice([user_id] * 12 + [None, " U003", "closed", "U085"]),
                rng.choice([None, -1, 0, 1, 3, 5, 20, 2**31 - 1]),
                received_at - timedelta(hours=rng.choice([0, 1, 100, 168, 169, -1])),
            )
        )
    return rows + rng.sample(rows, 15)


def _generate_edge_case_searches() -> list[tuple]:
    searches = [
        *(("UserID", pattern) for pattern in ("u00", "^U0[1-2]5$", "", "(")),
        *(
            ("Name", pattern)
            for pattern in (
                "ZOË",
                "мор",
                "two.lines",
                "^lines",
                "^ ",
                '"',
                "a|Comma",
                "мор",
                None,
            )
        ),
        *(
            ("Email", pattern)
            for pattern in ("a.b", r"a\.b", "+tag", r"\+tag", "^[^@]*$", "@x")
        ),
        ("Phone", "1"),
    ]
    return [(search_id, *search) for search_id, search in enumerate(searches)]


def _generate_edge_case_uploads(
    rng: random.Random,
    learners: list[tuple],
    courses: list[tuple],
    enrollments: list[tuple],
) -> list[tuple]:
    # Synthetic values and lines, deliberately malformed for the tests.
    edge_case_values = [
        "",
        "twenty",
        "4,5",
        "1,249.00",
        "4",
        "-3.5",
        "1.234",
        "1e3",
        " 7",
        "007",
        "1234",
        "٣",
        "9" * 17,
    ]
    edge_case_values.append("U777")
    malformed_lines = [
        "",
        " ",
        "short",
        ",,,,,,,,",
        '"unclosed,1,2,3',
        'a"b,1,2,3',
        '"a"b,1,2,3,4',
        '"",,"",',
    ]
    files = [
        ("users.csv", ""),
        ("users.csv", '"UserID,UserName'),
        ("USERS.CSV", "UserID\nU1"),
        ("courses.csv", "\n"),
    ]
    for _ in range(45):
        spec, rows = rng.choice(
            list(
                zip(
                    schemas.UPLOADABLE_SPECS,
                    (learners, courses, enrollments),
                    strict=True,
                )
            )
        )
        columns = [field.csv_header for field in spec.csv_fields]
        padded_columns = [" " + columns[0], *columns[1:]]
        header = rng.choice(
            [
                columns,
                columns,
                columns[1:],
                [*columns, "Notes"],
                [*columns, columns[0]],
                padded_columns,
            ]
        )
        header = rng.sample(header, len(header))
        line_end = rng.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for row in rng.choices(rows[:25], k=rng.randrange(14)):
            values = dict(zip(columns, row, strict=False))
            writer.writerow(
                (
                    rng.choice(edge_case_values)
                    if rng.random() < 0.12
                    else values.get(name)
                )
                for name in header
            )
            if rng.random() < 0.2:
                buffer.write(rng.choice(malformed_lines) + line_end)
        bom = rng.choice(["", "\ufeff"])
        files.append(
            (
                spec.csv_name,
                bom + buffer.getvalue().removesuffix(rng.choice(["", line_end])),
            )
        )
    files += files[-4:]
    upload_ids = rng.sample(range(1000), len(files))
    return [
        (upload_id, name, datetime(2025, 1, rng.randint(1, 4)), content)
        for upload_id, (name, content) in zip(upload_ids, files, strict=True)
    ]


def generate_clustered_platform(per_group: int = 60, seed: int = 2) -> PlatformTables:
    """Generate three well-separated learner segments. The first letter of each user ID identifies its segment."""
    rng = random.Random(seed)
    courses_by_segment = {
        "E": [
            (f"e{n:02}", f"Topic {n % 8}", "Free", "Beginner", 3.5) for n in range(40)
        ],
        "P": [
            (f"p{n:02}", "Career", "Certification", "Intermediate", 4.9)
            for n in range(12)
        ],
        "S": [(f"s{n:02}", "Depth", "Paid", "Advanced", 4.2) for n in range(12)],
    }
    purchase_profiles = {"E": (14, 0), "P": (3, 6000), "S": (7, 900)}
    tables = {
        "learners": [],
        "learner_clusters": [],
        "enrollments": [],
        "courses": sum(courses_by_segment.values(), []),
    }
    for cluster_id, (segment, (course_count, price)) in enumerate(
        purchase_profiles.items()
    ):
        for i in range(per_group):
            user_id = f"{segment}{i:03}"
            start = datetime(2024, 1, 1) + timedelta(days=i * 540 // per_group)
            tables["learners"].append(
                (user_id, f"Name {user_id}", rng.randint(20, 40), "Other", None)
            )
            tables["learner_clusters"].append((user_id, cluster_id))
            for step, course in enumerate(
                rng.sample(courses_by_segment[segment], course_count)
            ):
                day = start + timedelta(days=step * 200 // course_count)
                tables["enrollments"].append(
                    make_purchase_row(user_id, course[0], day.date().isoformat(), price)
                )
    return tables
