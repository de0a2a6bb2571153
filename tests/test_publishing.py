"""Tests that related outputs are published atomically and that reruns reflect the current input tables."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from segmentry.plans.dashboard import records, serving
from segmentry.plans.files.merges import merge_all_uploads
from segmentry.sources.files import read_csv
from segmentry.sources.publishing import Published, publishing
from segmentry.sources.tables import Tables
from tests import made_up
from tests.comparing import assert_same_table
from tests.stopping import stopped_while_writing


def interrupt_after_each_write(job):
    """Rerun the job until it completes, interrupting it one write later each time and yielding after each interruption."""
    for interrupt_at in count():
        write_counter = count()

        def with_interrupt(write):
            def wrapper(*args, **kwargs):
                write(*args, **kwargs)
                if next(write_counter) == interrupt_at:
                    raise InterruptedError

            return wrapper

        with pytest.MonkeyPatch.context() as patch:
            for name in ("parquet", "csv"):
                patch.setattr(
                    DataFrameWriter,
                    name,
                    with_interrupt(getattr(DataFrameWriter, name)),
                )
            try:
                job()
            except InterruptedError:
                yield interrupt_at
            else:
                return


def test_reader_only_sees_runs_committed_before_it_was_created(spark, tmp_path):
    def publish(*names):
        with publishing(spark, str(tmp_path)) as run_dir:
            for name in names:
                Path(run_dir, name).touch()

    publish("table", "model")
    early_reader = Published(spark, str(tmp_path))
    with stopped_while_writing("runs/2"):
        publish("table", "model")
    publish("table")
    late_reader = Published(spark, str(tmp_path))
    paths = [
        early_reader.path("table"),
        late_reader.path("table"),
        late_reader.path("model"),
        late_reader.path("other"),
    ]
    assert paths == [
        f"{tmp_path}/{path}"
        for path in ("runs/1/table", "runs/3/table", "runs/1/model", "other")
    ]


@pytest.mark.parametrize(
    ("publish", "look_up"),
    [
        (serving.recommendation_page, serving.learner_page),
        (records.publish_learner_records, records.learner_record),
    ],
)
def test_publish_is_atomic_when_interrupted_after_any_write(
    spark, tmp_path, publish, look_up
):
    platform = made_up.make_worked_example() | {"dashboard_requests": []}
    out_dir = str(tmp_path / "out")
    publish(spark, made_up.write_tables(tmp_path / "old", platform), out_dir)
    old_rows = look_up(spark, out_dir, "U1").collect()
    platform["enrollments"] = [
        made_up.make_purchase_row(*ids, "2024-05-01")
        for ids in [("U1", "I2"), *[("U5", "I5")] * 3]
    ]
    new_dir = made_up.write_tables(tmp_path / "new", platform)
    publish(spark, new_dir, f"{tmp_path}/fresh")
    new_rows = look_up(spark, f"{tmp_path}/fresh", "U1").collect()

    observed = [
        look_up(spark, out_dir, "U1").collect()
        for _ in interrupt_after_each_write(lambda: publish(spark, new_dir, out_dir))
    ]
    assert (
        old_rows != new_rows
        and observed[0] == old_rows
        and all(rows in (old_rows, new_rows) for rows in observed)
    )
    assert look_up(spark, out_dir, "U1").collect() == new_rows


def test_merge_rerun_after_inserts_updates_and_deletes_matches_fresh_merge(
    spark, odd_dir, tmp_path
):
    platform = made_up.generate_edge_case_platform()
    out_dir = str(tmp_path / "out")
    uploaded_df = merge_all_uploads(
        Tables(spark, odd_dir), out_dir
    ).enrollments.exceptAll(Tables(spark, odd_dir).enrollments)
    platform["enrollments"][:9] = [
        made_up.make_purchase_row("new", "C01", "2025-01-01"),
        uploaded_df.first(),
    ]
    platform["learners"] = [
        *platform["learners"][1:-2],
        ("U089", None, 99, None, None),
        ("new", "New", 20, None, None),
    ]
    platform["courses"] = [
        (course_id, course_type, category, *rest)
        for course_id, category, course_type, *rest in platform["courses"]
    ]
    updated_tables = Tables(spark, made_up.write_tables(tmp_path / "today", platform))
    rerun = merge_all_uploads(updated_tables, out_dir)
    fresh = merge_all_uploads(updated_tables, f"{tmp_path}/fresh")
    for name, df in rerun.inputs.items():
        assert_same_table(df, fresh.inputs[name])
