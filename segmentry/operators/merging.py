"""Merge uploaded rows into stored tables. Merges are idempotent and independent of file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.sizing import materialize
from segmentry.operators.uploads import PROVENANCE_COLUMNS


def with_null_provenance(df: DataFrame, uploaded_df: DataFrame) -> DataFrame:
    """Add null provenance columns typed as in ``uploaded_df``. Null provenance sorts as older than any upload."""
    return df.withColumns(
        {
            name: F.lit(None).cast(uploaded_df.schema[name].dataType)
            for name in PROVENANCE_COLUMNS
        }
    )


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check that two tables hold the same multiset of rows by comparing row hash sums. Neither is shuffled."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*left.columns, *map(F.isnull, left.columns)).cast(
        "decimal(28,0)"
    )
    return (
        not left.select(row_hash.alias("hash"))
        .union(right.select(-row_hash))
        .agg(F.sum("hash"))
        .first()[0]
    )


def get_rows_to_upsert(
    stored_df: DataFrame, uploaded_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest uploaded row per key, if the key is new or the row is newer than the stored one.

    Uses an aggregation instead of a window, so a key with many versions is partially aggregated before the shuffle.
    """
    version = F.struct(*PROVENANCE_COLUMNS)
    row = F.struct(*stored_df.drop(key).columns)
    keyed_df = uploaded_df.filter(F.col(key).isNotNull())
    latest_df = materialize(
        keyed_df.groupBy(key)
        .agg(F.max_by(row, version).alias("row"))
        .select(key, "row.*")
    )
    stored_versions_df = lookup_join(
        stored_df.select(key, version.alias("stored_version")),
        latest_df.select(key),
        [key],
    )
    is_newer = F.isnull("stored_version") | (version > F.col("stored_version"))
    return (
        latest_df.join(stored_versions_df, key, "left")
        .filter(is_newer)
        .drop("stored_version")
    )


def get_new_rows(
    stored_df: DataFrame, uploaded_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the deduplicated uploaded rows not yet stored, with their earliest provenance and ``times_seen``.

    Rows are compared as structs, which makes the comparison null-safe. For uploads small enough to broadcast, the
    stored rows are only scanned, not shuffled.
    """
    row = F.struct(*key_columns).alias("row")
    deduplicated_df = materialize(
        uploaded_df.groupBy(row).agg(
            F.min(F.struct(*PROVENANCE_COLUMNS)).alias("first"),
            F.count("*").alias("times_seen"),
        )
    )
    existing_df = lookup_join(
        stored_df.select(row), deduplicated_df.select("row"), ["row"]
    ).distinct()
    return deduplicated_df.join(existing_df, "row", "left_anti").select(
        "first.*", "row.*", "times_seen"
    )
