"""Versioned Parquet tables with atomic commits.

Each commit is written to a new versioned folder, and readers only see folders whose write has completed. Existing
data is never modified or deleted, so a job can safely stop at any point. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentry.errors import MissingInputError
from segmentry.sources import folders

_FULL, _DELTA = "full", "delta"
_CHANGE_FOLDER = re.compile(r"v(?P<version>-?\d+)_(?P<kind>full|delta)_\w+")
_VERSION_COLUMN = "table_version"


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class StoredTable:
    """A versioned table that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if there are no commits."""
        commits = self._live_changes(newest_only=True)
        return commits[0].version if commits else None

    @property
    def change_count(self) -> int:
        """The number of commits in the current snapshot."""
        return len(self._live_changes())

    def holds(self, version: int) -> bool:
        """Return whether the table is at or beyond ``version``."""
        current_version = self.version
        return current_version is not None and current_version >= version

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        commits = self._live_changes()
        if not commits:
            raise MissingInputError(f"Nothing has been stored in {self.path} yet.")
        return self.spark.read.parquet(*(commit.folder for commit in commits))

    def create_if_missing(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` unless it already exists."""
        self.replace(df, version=0)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows. The write is skipped if the table is at or beyond ``version``, so retries are idempotent."""
        self._commit(df, _DELTA, version)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the current snapshot."""
        self._commit(df, _FULL, version)

    def _commit(self, df: DataFrame, kind: str, version: int | None) -> None:
        current_version = self.version
        if version is None:
            version = 0 if current_version is None else current_version + 1
        if current_version is None or version > current_version:
            folder = f"{self.path}/v{version}_{kind}_{uuid.uuid4().hex[:12]}"
            df.write.parquet(folder)
            folders.mark_finished(self.spark, folder)

    def _live_changes(self, newest_only: bool = False) -> list[_Commit]:
        """Return the completed commits back to and including the last overwrite, newest first."""
        matches = filter(
            None,
            map(_CHANGE_FOLDER.fullmatch, folders.list_names(self.spark, self.path)),
        )
        candidates = [
            _Commit(int(match["version"]), match["kind"], f"{self.path}/{match[0]}")
            for match in matches
        ]
        active_commits = []
        for commit in sorted(candidates, reverse=True):
            if folders.is_write_complete(self.spark, commit.folder):
                active_commits.append(commit)
                if newest_only or commit.kind == _FULL:
                    break
        return active_commits


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Upserts are appended and readers select the latest row per key. After ``compact_after`` commits, the next
    upsert compacts the table into a full snapshot, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 24,
    ) -> None:
        self._changes = StoredTable(spark, path)
        self._key = list(key)
        self._compact_after = compact_after

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if there are no commits."""
        return self._changes.version

    def holds(self, version: int) -> bool:
        """Return whether the table is at or beyond ``version``."""
        return self._changes.holds(version)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        df = self._changes.read()
        return (self._newest(df) if self._changes.change_count > 1 else df).drop(
            _VERSION_COLUMN
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have one row per key. Skipped if the table is at or beyond ``version``."""
        versioned_df = df.withColumn(_VERSION_COLUMN, F.lit(version).cast("bigint"))
        if self._changes.change_count < self._compact_after:
            self._changes.append(versioned_df, version)
        else:
            self._changes.replace(
                self._newest(self._changes.read().unionByName(versioned_df)), version
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as the next version. ``df`` must have one row per key."""
        version = 0 if self.version is None else self.version + 1
        self._changes.replace(
            df.withColumn(_VERSION_COLUMN, F.lit(version).cast("bigint")), version
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self._key).orderBy(F.desc(_VERSION_COLUMN))
        return (
            df.withColumn("age_rank", F.row_number().over(newest_first))
            .filter("age_rank = 1")
            .drop("age_rank")
        )
