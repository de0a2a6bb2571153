"""Data skipping for Parquet: a key-sorted layout and pushdown filters on that key.

In a sorted table, every file, row group and page covers a narrow key range, which Parquet records as min/max
statistics. A Bloom filter also skips row groups where a key is within the range but absent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_GROUP, ROWS_PER_PAGE = 8192, 256
# Spark pushes down IN lists of up to ten values as individual comparisons, and only those enable page skipping.
_MAX_IN_LIST_SIZE = 10
_MOST_LISTS, _MOST_LISTED_KEYS = 64, 10_000


def range_sort(rows: DataFrame, *sort_cols: str, tasks: int | None = None) -> DataFrame:
    """Sort rows within and across partitions. A skewed key can span several partitions. The input is scanned twice.

    If ``tasks`` is not given, Spark sizes the partitions by their compressed bytes.
    """
    salted = rows.withColumn("origin", F.spark_partition_id())
    range_cols = [*sort_cols, "origin"]
    partitioned = (
        salted.repartitionByRange(tasks, *range_cols)
        if tasks
        else salted.repartitionByRange(*range_cols)
    )
    return partitioned.drop("origin").sortWithinPartitions(*sort_cols)


def lookup_write_options(key: str) -> dict[str, object]:
    """Return the Parquet write options for rows sorted by ``key`` with :func:`range_sort`."""
    return {
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": ROWS_PER_GROUP,
    }


def has_few_keys(wanted: DataFrame) -> bool:
    """Return whether the row count is low enough to guarantee that :func:`key_filter` uses IN lists."""
    return wanted.count() <= _MOST_LISTED_KEYS


def key_filter(wanted: DataFrame, key: str) -> Column:
    """Build a pushdown filter that matches at least the non-null values of the string or integer ``key`` in ``wanted``.

    With up to a few hundred keys, the scan skips every page that cannot contain one. With several thousand, it skips
    the gaps between IN lists and the row groups whose dictionary has no match. Beyond that, it falls back to a min/max
    range filter.
    """
    keys = wanted.select(key).dropna()
    values = sorted(row[0] for row in keys.distinct().take(_MOST_LISTED_KEYS + 1))
    if len(values) > _MOST_LISTED_KEYS:
        return F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())
    max_list_size = max(_MAX_IN_LIST_SIZE, math.ceil(len(values) / _MOST_LISTS))
    return (
        F.expr(_build_in_predicate(key, values, max_list_size))
        if values
        else F.lit(False)
    )


def _build_in_predicate(key: str, values: Sequence[str | int], longest: int) -> str:
    """Build a binary search predicate over the sorted values, so each row is checked against only one IN list."""
    if len(values) <= longest:
        return f"{key} IN ({', '.join(map(_sql_literal, values))})"
    middle = len(values) // 2
    left, right = (
        _build_in_predicate(key, half, longest)
        for half in (values[:middle], values[middle:])
    )
    return f"({key} < {_sql_literal(values[middle])} AND {left} OR {key} >= {_sql_literal(values[middle])} AND {right})"


def _sql_literal(value: str | int) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"CAST(X'{value.encode().hex()}' AS string)"
        if isinstance(value, str)
        else str(value)
    )
