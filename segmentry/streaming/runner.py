"""Shared support for streaming jobs: output folders, trigger settings and exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from segmentry.session import temporary_defaults
from segmentry.sources.folders import job_folder
from segmentry.sources.schemas import TableSpec
from segmentry.sources.stored import KeyedTable, StoredTable
from segmentry.sources.tables import Tables

# Per-buyer or per-purchase state can exceed the heap. RocksDB keeps it on disk and checkpoints only the changes.
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Complete mode emits the entire state with every batch, so that state is small by design.
_SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class TriggerSettings:
    """Batch size and trigger. If ``poll_seconds`` is set, the job keeps running and polls for files at that interval."""

    files_per_batch: int = 1000
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerSettings()


class StreamJob:
    """A streaming query with its input tables and the output tables stored in its folder."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        name: str,
        trigger_settings: TriggerSettings,
    ) -> None:
        self.tables = Tables(spark, data_dir)
        self.folder = f"{job_folder(spark, output_dir, 'stream')}/{name}"
        self._pace = trigger_settings

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read an input table as a stream."""
        return self.tables.stream(spec, self._pace.files_per_batch)

    def stored(self, name: str) -> StoredTable:
        """Return the named output table."""
        return StoredTable(self.tables.spark, f"{self.folder}/{name}")

    def keyed(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return the named output table with support for upserts on ``key``."""
        return KeyedTable(self.tables.spark, f"{self.folder}/{name}", key)

    def run(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        result_table: StoredTable | KeyedTable,
        output_mode: str = "update",
    ) -> DataFrame:
        """Call ``write_batch`` on each micro-batch and return the contents of ``result_table`` when the query ends.

        ``write_batch`` must use the batch id as the version of every write, and must write ``result_table`` last.
        Spark may replay a batch after a restart, in which case each table skips the versions it has already committed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if result_table.holds(batch_id):
                # The batch is already committed, but it must still be computed for the query's state to advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch_id)

        poll_seconds = self._pace.poll_seconds
        trigger = (
            {"availableNow": True}
            if poll_seconds is None
            else {"processingTime": f"{poll_seconds} seconds"}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with temporary_defaults(
            self.tables.spark,
            _LARGE_STATE_CONFIG if output_mode == "update" else _SMALL_STATE_CONFIG,
        ):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return result_table.read()
