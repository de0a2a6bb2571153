"""An append-only Parquet table optimized for jobs that look up a few keys at each step."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from segmentry.sources import folders
from segmentry.sources.skipping import (
    has_few_keys,
    key_filter,
    lookup_write_options,
    range_sort,
)

_RUN_FOLDER = re.compile(r"v(?P<version>-?\d+)_appends(?P<first>\d+)-(?P<last>\d+)_\w+")
_ROWS_MARKER = "_ROWS_"
_COMPACTION_FAN_IN = 4


class _SortedRun(NamedTuple):
    last: int
    first: int
    version: int
    folder: str


class SortedTable:
    """An append-only table with the schema of ``template_df``. Each append writes a run: a directory sorted by ``key``.

    Compaction is tiered: every fourth append is merged with the previous three, every sixteenth with the previous
    fifteen, and so on. A reader therefore opens at most three runs per tier, and a row is rewritten once per tier.
    The first append is often a full backfill, so it is not compacted while it has more rows than all later runs combined.
    A write becomes visible only once committed, and superseded runs are not deleted.
    """

    def __init__(self, path: str, template_df: DataFrame, key: str) -> None:
        self._spark = template_df.sparkSession
        self._path = path
        self._schema = template_df.schema
        self._key = key

    @property
    def version(self) -> int | None:
        """The version of the latest committed append, or None if there is none."""
        return next((run.version for run in self._live_runs()), None)

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows. This is a no-op if the table has already reached ``version``, so retries are idempotent."""
        live_runs = self._live_runs()
        if live_runs and live_runs[0].version >= version:
            return
        seq_no, compaction_span = live_runs[0].last + 1 if live_runs else 1, 1
        while seq_no % (compaction_span * _COMPACTION_FAN_IN) == 0:
            compaction_span *= _COMPACTION_FAN_IN
        runs_to_compact = self._worth_merging(
            [run for run in live_runs if run.last > seq_no - compaction_span]
        )
        first_seq_no = min((run.first for run in runs_to_compact), default=seq_no)
        run_dir = f"{self._path}/v{version}_appends{first_seq_no}-{seq_no}_{uuid.uuid4().hex[:12]}"
        merged = range_sort(df.unionByName(self._read(runs_to_compact)), self._key)
        observation = Observation()
        merged.observe(observation, F.count("*").alias("rows")).write.options(
            **lookup_write_options(self._key)
        ).parquet(run_dir)
        folders.write_text(
            self._spark, f"{run_dir}/{_ROWS_MARKER}{observation.get['rows']}", ""
        )
        folders.mark_finished(self._spark, run_dir)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose key appears in ``keys_df``."""
        return self._read(self._live_runs()).filter(key_filter(keys_df, self._key))

    def most_rows_near(self, keys_df: DataFrame) -> int | None:
        """Return an upper bound on the row count of :meth:`read_near` without scanning the table.

        Returns None for a small key set, where data skipping prunes most rows.
        """
        return (
            None
            if has_few_keys(keys_df)
            else sum(map(self._row_count, self._live_runs()))
        )

    def _worth_merging(self, runs: list[_SortedRun]) -> list[_SortedRun]:
        later_runs = [run for run in runs if run.last > 1]
        if later_runs != runs and self._row_count(runs[-1]) > sum(
            map(self._row_count, later_runs)
        ):
            return later_runs
        return runs

    def _row_count(self, run: _SortedRun) -> int:
        """Return the row count from the run's marker file, falling back to counting rows if there is no marker."""
        markers = [
            name
            for name in folders.list_names(self._spark, run.folder)
            if name.startswith(_ROWS_MARKER)
        ]
        return (
            int(markers[0].removeprefix(_ROWS_MARKER))
            if markers
            else self._read([run]).count()
        )

    def _read(self, runs: Sequence[_SortedRun]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(run.folder for run in runs)
        )

    def _live_runs(self) -> list[_SortedRun]:
        """Return the committed runs that together cover every append exactly once, newest first."""
        matches = filter(
            None,
            map(_RUN_FOLDER.fullmatch, folders.list_names(self._spark, self._path)),
        )
        runs = [
            _SortedRun(
                *map(int, match.group("last", "first", "version")),
                f"{self._path}/{match[0]}",
            )
            for match in matches
        ]
        live_runs = []
        for run in sorted(runs, reverse=True):
            if (
                not live_runs or run.last < live_runs[-1].first
            ) and folders.is_write_complete(self._spark, run.folder):
                live_runs.append(run)
        return live_runs
