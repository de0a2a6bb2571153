"""Published learner records: each learner's profile and full purchase history, stored for point lookups.

Records are partitioned by hash bucket of ``user_id`` and sorted by ``user_id``, so a lookup lists one directory and
reads one Parquet page of one row group. Very long histories are split across several rows, called *record pages*.
"""

from __future__ import annotations

import math
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.common.sizing import materialize_with_count
from segmentry.sources import folders
from segmentry.sources.files import write_parquet
from segmentry.sources.publishing import Published, publishing

_TABLE_NAME = "learner_records"
_PAGES_SCHEMA = (
    "user_id string, user_name string, age int, gender string, email string, cluster_id bigint, segment_name string, "
    "total_courses bigint, total_spend double, avg_rating double, diversity_score double, "
    "history array<struct<enrolled_on date, course_id string, course_category string, course_level string, "
    "course_type string, amount decimal(18,2)>>, rows_before bigint, is_whole boolean, bucket bigint"
)
_FEWEST_BUCKETS = 16
_PURCHASES_PER_BUCKET = 10_000_000


def publish_records(pages: DataFrame, folder: str) -> None:
    """Atomically replace the directory's published records with the output of ``explorer.build_record_pages``."""
    pages, total_size = materialize_with_count(pages, F.size("history") + 1)
    num_buckets = max(_FEWEST_BUCKETS, math.ceil(total_size / _PURCHASES_PER_BUCKET))
    bucketed = pages.withColumn("bucket", F.crc32("user_id") % num_buckets)
    with publishing(pages.sparkSession, folder) as run_dir:
        write_parquet(
            bucketed,
            run_dir,
            f"{_TABLE_NAME}/{num_buckets}",
            partition_by="bucket",
            lookup_by=["user_id", "rows_before"],
        )


class PublishedRecords:
    """A snapshot of a directory's published learner records at construction time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path = Published(spark, folder).require(
            _TABLE_NAME, "Run the publish_learner_records job first."
        )
        (num_buckets,) = folders.list_names(spark, path)
        self._spark = spark
        self._root = f"{path}/{num_buckets}"
        self._buckets = int(num_buckets)

    def pages(self) -> DataFrame:
        """Return the record pages of all learners."""
        return self._read(self._root).drop("bucket")

    def pages_of(self, user_id: str | None) -> DataFrame:
        """Return one learner's record pages, or an empty DataFrame for a null or unknown id."""
        bucket = zlib.crc32((user_id or "").encode()) % self._buckets
        partition_path = f"{self._root}/bucket={bucket}"
        df = self._read(
            partition_path
            if folders.exists(self._spark, partition_path)
            else self._root
        )
        return df.filter(
            (F.col("bucket") == bucket) & (F.col("user_id") == user_id)
        ).drop("bucket")

    def _read(self, path: str) -> DataFrame:
        return (
            self._spark.read.schema(_PAGES_SCHEMA)
            .option("basePath", self._root)
            .parquet(path)
        )
