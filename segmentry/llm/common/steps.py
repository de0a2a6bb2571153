"""Input selection, checkpointing and partition sizing helpers for multi-step operators."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.common.sizing import materialize
from segmentry.session import SMALL_ARROW_BATCH_CONFIG, temporary_defaults
from segmentry.sources.files import require_columns

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_NARROW_ROWS_PER_TASK = 200_000


def select_typed_columns(
    df: DataFrame, description: str, **column_types: str
) -> DataFrame:
    """Select and cast the named columns, dropping the rest so they cannot collide with an operator's own columns."""
    require_columns(df.columns, column_types, description)
    return df.select(
        *(
            F.col(name).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast the ``doc_id`` and ``text`` columns of a documents table."""
    return select_typed_columns(
        docs, "The table of documents", doc_id="bigint", text="string"
    )


def checkpoint_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to small Arrow batches and per-query shuffle file cleanup, for materializing results."""
    return temporary_defaults(spark, SMALL_ARROW_BATCH_CONFIG | _SHUFFLE_CLEANUP_CONF)


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Evaluate a DataFrame that passes text to Python without the memory cost of Spark's default Arrow batch size.

    If the session already configures a batch size, the DataFrame stays lazy. Otherwise it is materialized now, using
    a small batch size that is reset afterwards.
    """
    if all(df.sparkSession.conf.get(key, None) for key in SMALL_ARROW_BATCH_CONFIG):
        return df
    with checkpoint_settings(df.sparkSession):
        return materialize(df)


def checkpoint_and_count(
    df: DataFrame,
    weight: Column | None = None,
    rows_per_task: int = _NARROW_ROWS_PER_TASK,
) -> tuple[DataFrame, int]:
    """Checkpoint ``df``, clean up its shuffle files, and return it with its row count or the sum of ``weight``.

    The result is coalesced because iterative steps leave fewer and fewer rows in the same number of files.
    """
    observation = Observation()
    row_count = F.count("*")
    with checkpoint_settings(df.sparkSession):
        total = row_count if weight is None else F.sum(weight)
        checkpointed = materialize(
            df.observe(observation, row_count.alias("rows"), total.alias("total"))
        )
    num_tasks = task_count(df.sparkSession, observation.get["rows"], rows_per_task)
    return checkpointed.coalesce(num_tasks), observation.get["total"] or 0


def drop_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Drop Spark's size estimate from a checkpointed DataFrame of narrow rows so it can be reused in a loop.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of both sides. In a loop, the number
    of digits that the driver has to store and multiply would double with every iteration.
    """
    spark = checkpointed.sparkSession
    jdf = checkpointed._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def release_broadcasts(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver to free the broadcasts of completed steps.

    Spark only cleans them up after a driver GC, which it triggers just once every 30 minutes by default.
    """
    spark._jvm.System.gc()


def limit_partitions(df: DataFrame, num_rows: float) -> DataFrame:
    """Coalesce to the partitions needed for ``num_rows`` narrow rows, regardless of the shuffle partition setting."""
    return df.coalesce(task_count(df.sparkSession, num_rows, _NARROW_ROWS_PER_TASK))


def task_count(spark: SparkSession, total_work: float, work_per_task: float) -> int:
    """Return the number of tasks needed to stay within ``work_per_task``, and at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )
