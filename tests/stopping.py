"""Fault injection helpers that simulate interrupted writes and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from segmentry.sources import folders


@contextmanager
def stopped_while_writing(path_part: str) -> Iterator[None]:
    """Inject and expect a failure in the write to a matching path, leaving data files but no _SUCCESS marker."""
    original_mark_finished = folders.mark_finished

    def mark_finished_or_fail(spark, folder: str) -> None:
        if path_part in folder:
            Path(folder, "_SUCCESS").unlink(missing_ok=True)
            raise RuntimeError("stopped on purpose")
        original_mark_finished(spark, folder)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(folders, "mark_finished", mark_finished_or_fail)
        yield


@contextmanager
def losing_executors(spark) -> Iterator[None]:
    """Simulate executor loss by dropping all cached blocks and shuffle outputs after checkpoint, toArrow or collect."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    df_class = type(spark.range(0))

    def with_executor_loss(action):
        def wrapper(df):
            result = action(df)
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for action_name in ("checkpoint", "toArrow", "collect"):
            patch.setattr(
                df_class,
                action_name,
                with_executor_loss(getattr(df_class, action_name)),
            )
        yield
