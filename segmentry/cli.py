"""Command-line interface: one subcommand per job, with an option for each job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from segmentry.errors import SegmentryError
from segmentry.jobs import all_jobs
from segmentry.session import build_session
from segmentry.sources.files import write_parquet
from segmentry.streaming.runner import TriggerSettings


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="segmentry", description="Learner segmentation and course recommendation."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save-to", metavar="DIR", help="write the whole result to DIR/JOB.parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        arg_type, *_ = typing.get_args(hints[name]) or [hints[name]]
        option = f"--{name.replace('_', '-')}"
        if arg_type is TriggerSettings:
            _add_job_arguments(parser, TriggerSettings)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
        elif name != "spark":
            parser.add_argument(name, type=arg_type)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    save_to = options.pop("save_to")
    show_rows = options.pop("show")
    if "poll_seconds" in options:
        options["pace"] = TriggerSettings(
            options.pop("files_per_batch"), options.pop("poll_seconds")
        )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("segmentry").setLevel(logging.INFO)
    try:
        result = all_jobs()[name](build_session(f"segmentry {name}"), **options)
        if save_to:
            result = write_parquet(result, save_to, f"{name}.parquet")
        if show_rows:
            result.show(show_rows, truncate=40)
    except SegmentryError as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    return 0
