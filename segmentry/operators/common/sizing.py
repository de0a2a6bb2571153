"""Helpers for checkpointing, caching, broadcasting and collecting data, with checks on the sizes they rely on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from segmentry.errors import TooLargeError
from segmentry.sources.folders import shared_folder

BROADCAST_LIMIT_SETTING = "spark.segmentry.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 2**20
MAX_MODEL_ROWS = 50_000


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared checkpoint directory, so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_count(
    rows: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the rows and, in the same pass, count them or sum ``weight`` over them."""
    observation = Observation()
    total = F.count("*") if weight is None else F.sum(weight)
    materialized_df = materialize(rows.observe(observation, total.alias("total")))
    return materialized_df, observation.get["total"] or 0


def materialize_with_broadcast_check(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the rows and, in the same pass, check whether they are small enough to broadcast."""
    row_bytes_sql = " + ".join(
        _estimate_bytes_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    materialized_df, size_in_bytes = materialize_with_count(rows, F.expr(row_bytes_sql))
    return materialized_df, fits_broadcast(rows.sparkSession, size_in_bytes)


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether ``size_in_bytes`` is within the configured broadcast limit."""
    return size_in_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is small enough for a single task.

    This triggers no job. Because it is only an estimate, use it only for load-balancing decisions.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return fits_broadcast(rows.sparkSession, int(str(estimated_bytes)))


def _estimate_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a Spark row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(12L + octet_length({value_sql}), 8L)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimate_bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_bytes_sql = _estimate_bytes_sql("entry", data_type.elementType)
        return f"coalesce(aggregate({value_sql}, 24L, (total, entry) -> total + {element_bytes_sql}), 8L)"
    return "8L"


def as_lookup(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size is within the limit.

    A larger table gets no hint and uses a shuffle join, where adaptive query execution handles skew.
    """
    materialized_df, is_small = materialize_with_broadcast_check(rows)
    return F.broadcast(materialized_df) if is_small else materialized_df


def repartition_by_key(rows: DataFrame, *key_cols: str, tasks: int = 1) -> DataFrame:
    """Repartition by ``key_cols`` into at least ``tasks`` partitions, for work that is expensive per row.

    Without an explicit partition count, Spark would coalesce partitions by their compressed size.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(max(num_partitions, tasks), *key_cols)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_MODEL_ROWS
) -> list[Row]:
    """Collect a small result, such as one row per cluster. Raise instead of truncating if it exceeds ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooLargeError(f"There are more than {limit} {description}.")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows so that its size is known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
