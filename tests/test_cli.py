"""Tests for the command-line interface."""

import pytest

from segmentry.cli import build_parser, main
from segmentry.jobs import all_jobs


def test_help_lists_every_job():
    help_text = " ".join(build_parser().format_help().split())
    assert all(f" {name} " in help_text for name in all_jobs())


@pytest.mark.usefixtures("spark")
def test_job_accepts_parameters_as_options(example_dir, capsys):
    assert main(["recommend_for_learner", example_dir, "U1", "--top-n", "1"]) == 0
    stdout = capsys.readouterr().out
    assert "I2" in stdout and "I5" not in stdout


def test_streaming_job_accepts_batch_size_and_saves_result(
    spark, example_dir, tmp_path
):
    assert (
        main(
            [
                "stream_monthly_revenue",
                example_dir,
                "--files-per-batch",
                "1",
                "--save-to",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/stream_monthly_revenue.parquet").count() == 3


@pytest.mark.usefixtures("spark")
def test_failure_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert main(["monthly_revenue", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith(
        "monthly_revenue: Table 'enrollments' is missing"
    )
