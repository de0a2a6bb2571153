"""Rank a buyer's preferred category or level by purchase count, breaking ties by earliest date, then smallest value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Spark sorts fastest when the key's 8-byte prefix is distinctive. User ids share a prefix, so a hash comes first.
BUYER_KEY = ("buyer_hash", "user_id")


def gather_buyers(
    aggregates_df: DataFrame, courses_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``buyer_hash`` to the purchase aggregates and join them to their courses.

    Partition the aggregates with :func:`purchases.repartition_by_buyer` first, as
    :func:`purchases.aggregate_purchases_by_buyer` does. Windows and aggregations over ``BUYER_KEY`` then reuse those
    bounded-size partitions and need no shuffle.
    """
    return aggregates_df.withColumn("buyer_hash", F.xxhash64("user_id")).join(
        courses_df, "course_id", how
    )


def standing(value: Column, row_count: Column, first_date: Column) -> Column:
    """Build a sort key that ranks a value for a buyer. The smallest key is preferred; a null value gives a null key."""
    fields = {
        "fewer_rows": -row_count,
        "undated": first_date.isNull(),
        "first_day": first_date,
        "value": value,
    }
    return F.when(
        value.isNotNull(),
        F.struct(*(field.alias(name) for name, field in fields.items())),
    )


def buyer_value_window(column: str) -> WindowSpec:
    """Return a window partitioned by buyer and the course attribute ``column``."""
    return Window.partitionBy(*BUYER_KEY, column)


def preference_sort_key(column: str, window: WindowSpec | None = None) -> Column:
    """Build the sort key for ``column`` on :func:`gather_buyers` output, by default over :func:`buyer_value_window`."""
    window = window or buyer_value_window(column)
    return standing(
        F.col(column),
        F.sum("enrollment_count").over(window),
        F.min("first_enrolled_on").over(window),
    )
