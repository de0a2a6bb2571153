"""Atomic publishing of multiple outputs.

A job writes related outputs, such as a segment table and its model, to a new ``runs/<number>`` directory and then
commits the run with a ``_SUCCESS`` marker. Readers resolve each output to the latest committed run that contains it.
Creating the marker is the only step visible to readers, so after a failure at any point they see either all old or all
new results. Nothing is overwritten or deleted, so in-progress reads of an earlier run are unaffected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, dropwhile

from pyspark.sql import SparkSession

from segmentry.errors import MissingInputError
from segmentry.sources import folders

log = logging.getLogger(__name__)


class Published:
    """A consistent snapshot of a directory's published outputs at construction time. Later commits are not visible."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        newest_first = (
            _run_folder(folder, number)
            for number in reversed(_run_numbers(spark, folder))
        )
        self._runs = list(
            dropwhile(
                lambda run_dir: not folders.is_write_complete(spark, run_dir),
                newest_first,
            )
        )

    def find(self, name: str) -> str | None:
        """Return the output's path in the latest committed run that contains it, or None if there is no such run."""
        candidates = (
            run_dir
            for run_dir in self._runs
            if folders.exists(self._spark, f"{run_dir}/{name}")
        )
        path = next(
            (
                f"{run_dir}/{name}"
                for run_dir in candidates
                if folders.is_write_complete(self._spark, run_dir)
            ),
            None,
        )
        if path and folders.exists(self._spark, f"{self._folder}/{name}"):
            log.warning(
                "Reading the published %s, not %s/%s.", path, self._folder, name
            )
        return path

    def path(self, name: str) -> str:
        """Return the output's published path, falling back to ``folder/name``."""
        return self.find(name) or f"{self._folder}/{name}"

    def require(self, name: str, hint: str) -> str:
        """Like :meth:`find`, but raise ``MissingInputError`` with ``hint`` in the message if the output is missing."""
        if path := self.find(name):
            return path
        raise MissingInputError(f"{self._folder} has no published {name}. {hint}")


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Resolve ``folder/name`` to its latest published version, or return the path unchanged if there is none."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return Published(spark, folder or ".").find(name) or path


@contextmanager
def publishing(
    spark: SparkSession, folder: str, resume_after: str | None = None
) -> Iterator[str]:
    """Yield a new run directory and commit it if the ``with`` block exits without an error.

    If the last run was interrupted after marking its ``resume_after`` step complete, that run is resumed instead.
    """
    last_number = max(_run_numbers(spark, folder), default=0)
    run_dir = _run_folder(folder, last_number)
    if (
        not resume_after
        or folders.is_write_complete(spark, run_dir)
        or not folders.is_write_complete(spark, f"{run_dir}/{resume_after}")
    ):
        candidates = (_run_folder(folder, number) for number in count(last_number + 1))
        run_dir = next(
            candidate for candidate in candidates if folders.try_lock(spark, candidate)
        )
    yield run_dir
    folders.mark_finished(spark, run_dir)
    log.info("Published %s.", run_dir)


def _run_numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name)
        for name in folders.list_names(spark, f"{folder}/runs")
        if name.isdecimal()
    )


def _run_folder(folder: str, number: int) -> str:
    return f"{folder}/runs/{number}"
