"""Enrich the purchase log with parsed dates and course attributes, and aggregate it to one row per buyer and course.

The catalogue has no broadcast hint: Spark broadcasts it if it is small enough and otherwise uses a shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.errors import InvalidDataError
from segmentry.functions.dates import is_before, parse_day
from segmentry.functions.numbers import MONEY_TOTAL
from segmentry.operators.common.joins import HOT_KEY_ROWS, LookupTable, find_hot_keys
from segmentry.operators.common.sizing import is_small_input

COURSE_ATTRIBUTES = ("course_category", "course_type", "course_level", "course_rating")

# Purchases have no id, so these columns form the deduplication key.
PURCHASE_COLUMNS = ("user_id", "course_id", "transaction_date", "amount")

ROWS_PER_TASK_SETTING = "spark.segmentry.purchasesPerTask"
# A purchase takes about 15 bytes in a shuffle, but nearly 1 KB in the downstream aggregations and sorts.
_DEFAULT_ROWS_PER_TASK = 500_000


def with_purchase_date(enrollments_df: DataFrame) -> DataFrame:
    """Add ``enrolled_on``, which is null where ``transaction_date`` is not a valid date."""
    return enrollments_df.withColumn(
        "enrolled_on", parse_day(F.col("transaction_date"))
    )


def filter_valid_dates(enrollments_df: DataFrame) -> DataFrame:
    """Keep the rows with a valid date, adding it as ``enrolled_on``."""
    return with_purchase_date(enrollments_df).filter(F.col("enrolled_on").isNotNull())


def require_valid_dates(enrollments_df: DataFrame) -> None:
    """Raise ``InvalidDataError`` with an example value if any non-null ``transaction_date`` is not a valid date."""
    invalid_df = with_purchase_date(enrollments_df).filter(
        "transaction_date IS NOT NULL AND enrolled_on IS NULL"
    )
    example = invalid_df.select("transaction_date").first()
    if example is not None:
        raise InvalidDataError(
            f"enrollments holds dates that are not a yyyy-MM-dd day, such as {example[0]!r}."
        )


def received_before(enrollments_df: DataFrame, cutoff_date: str) -> DataFrame:
    """Return the purchase log as of the start of ``cutoff_date``."""
    return enrollments_df.filter(is_before(F.col("received_at"), cutoff_date))


def fill_received_at(enrollments_df: DataFrame) -> DataFrame:
    """Fill null ``received_at`` with the purchase date, or else the log's latest timestamp. Drop rows still null."""
    arrival_time = F.coalesce(
        "received_at", parse_day(F.col("transaction_date")).cast("timestamp_ntz")
    )
    filled_df = enrollments_df.withColumn(
        "received_at",
        F.coalesce(arrival_time, enrollments_df.agg(F.max(arrival_time)).scalar()),
    )
    return filled_df.filter(F.col("received_at").isNotNull())


def enrich_purchases(enrollments_df: DataFrame, courses_df: DataFrame) -> DataFrame:
    """Add the parsed date, course attributes and an ``in_catalog`` flag to every purchase."""
    enriched_df = with_purchase_date(enrollments_df).join(
        courses_df.withColumn("in_catalog", F.lit(True)), "course_id", "left"
    )
    return enriched_df.fillna({"in_catalog": False})


def aggregate_purchases(
    enrollments_df: DataFrame, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Aggregate to one row per buyer and course id (including null), with the metrics that features are built from.

    Rows are partially aggregated before the shuffle and distributed across course ids, so even a skewed account with
    a third of the log produces at most one row per course.
    """
    return (
        with_purchase_date(enrollments_df.filter(F.col("user_id").isNotNull()))
        .groupBy(*by, "course_id")
        .agg(
            F.count("*").alias("enrollment_count"),
            F.count("amount").alias("priced_count"),
            F.sum("amount").alias("spend"),
            F.min("enrolled_on").alias("first_enrolled_on"),
            F.max("enrolled_on").alias("last_enrolled_on"),
        )
    )


def to_single_row_aggregates(
    enrollments_df: DataFrame, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Project each row with a non-null ``user_id`` to the aggregate schema. Supports streaming DataFrames."""
    return with_purchase_date(
        enrollments_df.filter(F.col("user_id").isNotNull())
    ).selectExpr(
        *by,
        "course_id",
        "1L AS enrollment_count",
        "int(amount IS NOT NULL) AS priced_count",
        "amount AS spend",
        "enrolled_on AS first_enrolled_on",
        "enrolled_on AS last_enrolled_on",
    )


def find_hot_accounts(
    enrollments_df: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> list[str]:
    """Sample the user ids to find accounts with too many rows for one task. The result size is bounded."""
    return [
        row.user_id
        for row in find_hot_keys(
            enrollments_df.select("user_id").dropna(), "user_id", hot_rows
        ).collect()
    ]


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to bound the learner-course rows per task, with at least one task per core."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def repartition_by_buyer(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``user_id`` into enough partitions that per-task memory does not grow with the log.

    Triggers a count unless the input is small. Pass a ``source_df`` with at least as many rows if it is cheaper to count.
    """
    source_df = df if source_df is None else source_df
    if is_small_input(source_df):
        return df.repartition("user_id")
    return df.repartition(task_count(df.sparkSession, source_df.count()), "user_id")


def filter_to_buyers(
    aggregates_df: DataFrame, buyers: LookupTable, max_rows: int | None = None
) -> DataFrame:
    """Filter stored aggregates to ``buyers``, partitioned as in :func:`repartition_by_buyer` with a single shuffle.

    Pass ``max_rows``, a known upper bound on the number of aggregate rows, to skip the scan that counts them.
    """

    def repartition(df: DataFrame) -> DataFrame:
        if max_rows is None or is_small_input(aggregates_df):
            return repartition_by_buyer(df, aggregates_df)
        return df.repartition(task_count(df.sparkSession, max_rows), "user_id")

    if buyers.is_small:
        return repartition(
            aggregates_df.join(F.broadcast(buyers.rows), "user_id", "left_semi")
        )
    # Use an inner join: Spark would push a semi-join below the repartition and shuffle the aggregates twice.
    return repartition(aggregates_df).join(
        buyers.rows.select("user_id").distinct(), "user_id"
    )


def aggregate_purchases_by_buyer(
    enrollments_df: DataFrame,
    wanted: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
    by: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Return the rows of :func:`aggregate_purchases`, partitioned by buyer with a single shuffle of the log.

    Few purchases repeat a buyer-course pair, so pre-aggregation only pays off for hot accounts, which a small log
    cannot have. Hot accounts are pre-aggregated in a separate scan, or dropped if ``wanted`` is given and omits them.
    """
    hot_user_ids = (
        []
        if is_small_input(enrollments_df)
        else find_hot_accounts(enrollments_df, hot_rows)
    )
    partials_df = to_single_row_aggregates(
        enrollments_df.filter(~F.col("user_id").isin(hot_user_ids)), by
    )
    if hot_user_ids and wanted is not None:
        hot_user_ids = [
            row.user_id
            for row in wanted.select("user_id")
            .filter(F.col("user_id").isin(hot_user_ids))
            .distinct()
            .collect()
        ]
    if hot_user_ids:
        partials_df = partials_df.unionByName(
            aggregate_purchases(
                enrollments_df.filter(F.col("user_id").isin(hot_user_ids)), by
            )
        )
    return merge_purchase_aggregates(
        repartition_by_buyer(partials_df, enrollments_df), by
    ).withColumn("spend", F.col("spend").cast(MONEY_TOTAL))


def merge_purchase_aggregates(
    partials_df: DataFrame, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Merge partial aggregates from disjoint parts of the log into one row per buyer and course."""
    return partials_df.groupBy(*by, "course_id").agg(
        F.sum("enrollment_count").alias("enrollment_count"),
        F.sum("priced_count").alias("priced_count"),
        F.sum("spend").alias("spend"),
        F.min("first_enrolled_on").alias("first_enrolled_on"),
        F.max("last_enrolled_on").alias("last_enrolled_on"),
    )


def course_ownership(enrollments_df: DataFrame) -> DataFrame:
    """Return one row per account and purchased course, with the enrollment count and earliest valid date."""
    owned_df = aggregate_purchases(
        enrollments_df.filter(F.col("course_id").isNotNull())
    )
    return owned_df.select(
        "user_id", "course_id", "enrollment_count", "first_enrolled_on"
    )
