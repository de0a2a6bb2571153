"""Helpers for paths on any Hadoop-compatible file system and for the shared directory that jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from segmentry.errors import UnsafeOutputError

_SUCCESS_MARKER = "_SUCCESS"
_CLAIM_MARKER = "_CLAIMED"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute and including the file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker to record that all writes for this directory are complete."""
    file_system, marker_path = _get_filesystem_and_path(
        spark, f"{folder}/{_SUCCESS_MARKER}"
    )
    file_system.createNewFile(marker_path)


def try_lock(spark: SparkSession, folder: str) -> bool:
    """Try to lock a directory for a single writer by creating a marker file. Return False if it is already locked."""
    file_system, marker_path = _get_filesystem_and_path(
        spark, f"{folder}/{_CLAIM_MARKER}"
    )
    return file_system.createNewFile(marker_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a newly written file to its final path. Raise an error if the destination exists or the rename fails."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if exists(spark, new_path) or not file_system.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise UnsafeOutputError(f"{path} cannot be named {new_path}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(qualify_path(spark, configured_dir) + "/")
        ):
            context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not context.master.startswith("local"):
            raise UnsafeOutputError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="segmentry-"))
    return context.getCheckpointDir()


def job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return a job's output directory: ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty temporary directory that is accessible to all executors, and delete it on exit."""
    folder = f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)
