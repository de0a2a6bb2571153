"""Incremental feature refresh that recomputes only new learners and learners with new purchases."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.errors import MissingInputError
from segmentry.functions.dates import (
    day_start_micros,
    epoch_micros,
    from_epoch_micros,
    truncate_to_month,
    year_month,
)
from segmentry.operators import purchases
from segmentry.operators.common.joins import LookupTable
from segmentry.operators.common.sizing import as_lookup, collect_bounded, materialize
from segmentry.operators.features import buyer_totals, feature_columns
from segmentry.sources import folders
from segmentry.sources.sorted_table import SortedTable
from segmentry.sources.stored import KeyedTable
from segmentry.sources.tables import Tables

log = logging.getLogger(__name__)


class FeatureStore:
    """A feature table and the additive purchase aggregates it is derived from, sorted by learner.

    The aggregate table's version is its high-water mark: the arrival time, in microseconds, up to which it covers the
    log. A marker records the feature table's own high-water mark. Features are always recomputed from the aggregates,
    so a failure between the writes neither loses nor double-counts a row.
    """

    def __init__(self, tables: Tables, folder: str) -> None:
        self._spark = tables.spark
        self._learners = tables.learners.select("user_id")
        self._courses = tables.courses
        self._markers = f"{folder}/merged_until"
        self._tallies = SortedTable(
            f"{folder}/tallies",
            _aggregate_batch(tables.arrivals.limit(0), F.lit(None)),
            "user_id",
        )
        self._features = KeyedTable(self._spark, f"{folder}/features", ["user_id"])
        if self.merged_until is not None and self._tallies.version is None:
            raise MissingInputError(
                f"{folder} has features but no sorted tallies. Build the store in a new folder."
            )

    @property
    def merged_until(self) -> int | None:
        """The feature table's arrival-time high-water mark, or None before the initial build."""
        return max(
            map(int, folders.list_names(self._spark, self._markers)), default=None
        )

    def read(self) -> DataFrame:
        """Return the stored features of currently registered learners."""
        return self._features.read().join(self._learners, "user_id", "left_semi")

    def build(self, enrollments: DataFrame, until: int) -> None:
        """Build the initial table, with one row per learner, from the rows received up to ``until``."""
        self._take_in(enrollments, until, F.lit(None), LookupTable.of(self._learners))

    def merge(self, enrollments: DataFrame, until: int) -> None:
        """Merge one month's rows up to ``until``, updating only the affected learners. Idempotent."""
        buyers = (
            _filter_received_between(enrollments, self.merged_until, until)
            .select("user_id")
            .distinct()
        )
        changed_learners = LookupTable.of(
            self._learners.join(as_lookup(buyers), "user_id", "left_semi")
        )
        self._take_in(
            enrollments, until, year_month(from_epoch_micros(until)), changed_learners
        )

    def add_new_learners(self) -> None:
        """Insert a row for each newly registered learner, with or without purchases."""
        new_learners = LookupTable.of(
            self._learners.join(self._features.read(), "user_id", "left_anti")
        )
        if not new_learners.rows.isEmpty():
            self._recompute(new_learners)

    def _take_in(
        self, enrollments: DataFrame, until: int, batch: Column, learners: LookupTable
    ) -> None:
        aggregated_until = self._tallies.version
        self._tallies.append(
            _aggregate_batch(
                _filter_received_between(enrollments, aggregated_until, until), batch
            ),
            until,
        )
        # After a failure the aggregates may be ahead of the features. Otherwise this is the learners' latest batch.
        self._recompute(
            learners,
            last_batch=batch if aggregated_until == self.merged_until else None,
        )
        folders.mark_finished(self._spark, f"{self._markers}/{until}")

    def _recompute(
        self, learners: LookupTable, last_batch: Column | None = None
    ) -> None:
        """Recompute and upsert features in one scan of the aggregates, or two if ``last_batch`` must be looked up."""
        stored_aggregates = self._tallies.read_near(learners.rows)
        aggregates = purchases.filter_to_buyers(
            stored_aggregates, learners, self._tallies.most_rows_near(learners.rows)
        )
        totals = buyer_totals(
            purchases.merge_purchase_aggregates(aggregates), self._courses
        )
        learner_totals = learners.rows.join(totals, "user_id", "left")
        if last_batch is None:
            last_batches = (
                aggregates.filter("batch IS NOT NULL")
                .groupBy("user_id")
                .agg(F.max("batch").alias("last_batch"))
            )
            learner_totals = learner_totals.join(last_batches, "user_id", "left")
        else:
            learner_totals = learner_totals.withColumn(
                "last_batch", last_batch.cast("string")
            )
        version = self._features.version
        features = learner_totals.select(
            "user_id", *feature_columns(self._courses), "last_batch"
        )
        self._features.upsert(features, 0 if version is None else version + 1)


def _aggregate_batch(enrollments: DataFrame, batch: Column) -> DataFrame:
    return purchases.aggregate_purchases_by_buyer(enrollments).withColumn(
        "batch", batch.cast("string")
    )


def _filter_received_between(
    enrollments: DataFrame, after: int | None, until: int | None = None
) -> DataFrame:
    if after is not None:
        enrollments = enrollments.filter(
            F.col("received_at") > from_epoch_micros(after)
        )
    if until is not None:
        enrollments = enrollments.filter(
            F.col("received_at") <= from_epoch_micros(until)
        )
    return enrollments


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_build_before: str = "2025-10-01",
) -> DataFrame:
    """Build the stored feature table once, then merge each later month of arrivals, including late-arriving purchases.

    A rerun with the same ``output_dir`` resumes from the high-water mark and adds newly registered learners.
    ``last_batch`` is the latest merged month that changed a learner. Each merge pushes the changed ids down to the
    scan of earlier purchases, which skips other learners' rows as far as :func:`key_filter` allows.
    """
    tables = Tables(spark, data_dir)
    store = FeatureStore(tables, folders.job_folder(spark, output_dir, "feature-store"))
    if store.merged_until is None:
        store.build(tables.arrivals, until=day_start_micros(first_build_before) - 1)
    else:
        store.add_new_learners()

    pending = materialize(
        _filter_received_between(tables.arrivals, after=store.merged_until)
    )
    last_arrivals = pending.groupBy(truncate_to_month(F.col("received_at"))).agg(
        epoch_micros(F.max("received_at"))
    )
    for month, last_arrival in sorted(collect_bounded(last_arrivals, "months")):
        store.merge(pending, until=last_arrival)
        log.info("Merged the arrivals of %s.", f"{month:%Y-%m}")
    return store.read()
