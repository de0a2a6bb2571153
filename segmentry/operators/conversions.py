"""Attribute purchases to requests within a fixed conversion window, without an interval join."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.numbers import MONEY_TOTAL
from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.ordering import with_prefix_sums
from segmentry.operators.common.sizing import materialize

CONVERSION_WINDOW = timedelta(hours=168)

# At equal timestamps, window boundaries sort before purchases, making windows start-inclusive and end-exclusive.
_START, _END, _PURCHASE = 0, 1, 2


def attribute_purchases(
    requests: DataFrame, enrollments: DataFrame, window: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Return the purchase count, revenue and first purchase arrival time for each distinct converted request.

    A request converts if its user makes a purchase within ``window``. An interval join is quadratic for an account
    with many requests and many purchases. Instead, window boundaries and purchases are unioned into one timeline
    ordered by user and time. A window's totals are the difference between the prefix sums at its two boundaries.
    """
    purchase_events = (
        enrollments.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", F.col("received_at").alias("at"))
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("spend"))
        .withColumn("kind", F.lit(_PURCHASE))
    )
    window_bounds = F.array(
        F.col("requested_at"), F.col("requested_at") + F.lit(window)
    )
    boundary_events = requests.filter(F.col("user_id").isNotNull()).select(
        "request_id", "user_id", F.posexplode(window_bounds).alias("kind", "at")
    )
    events = purchase_events.unionByName(boundary_events, allowMissingColumns=True)
    sum_cols = {"rows_before": "rows", "spend_before": "spend"}
    timeline = materialize(
        with_prefix_sums(events, ["user_id", "at", "kind", "request_id"], sum_cols)
    )

    def value_at(boundary: int, column: str) -> Column:
        return F.max(F.when(F.col("kind") == boundary, F.col(column)))

    converted_requests = (
        timeline.filter(F.col("kind") != _PURCHASE)
        .groupBy("request_id", "user_id")
        .agg(
            (value_at(_END, "rows_before") - value_at(_START, "rows_before")).alias(
                "enrollment_count"
            ),
            (value_at(_END, "spend_before") - value_at(_START, "spend_before"))
            .cast(MONEY_TOTAL)
            .alias("revenue"),
            value_at(_START, "rows_before").alias("rows_before"),
        )
        .filter("enrollment_count > 0")
    )
    # The first purchase in a window has the same rows_before as the window's start, so use that as the join key.
    arrival_times = timeline.filter(F.col("kind") == _PURCHASE).selectExpr(
        "rows_before", "at AS first_received_at"
    )
    return lookup_join(converted_requests, arrival_times, ["rows_before"]).drop(
        "rows_before"
    )


def to_events(requests: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Union requests and purchases with a non-null ``user_id`` and add their ``day``. Both inputs may be streams."""
    events = requests.select("request_id", "user_id", "requested_at").unionByName(
        enrollments.select("user_id", "received_at", "amount"), allowMissingColumns=True
    )
    day = F.coalesce("requested_at", "received_at").cast("date")
    return events.filter(F.col("user_id").isNotNull()).withColumn("day", day)


def find_affected_requests(
    new_events: DataFrame,
    load_events: Callable[[DataFrame], DataFrame],
    window: timedelta = CONVERSION_WINDOW,
) -> tuple[DataFrame, DataFrame]:
    """Return the requests whose attribution the new events can change, and all candidate purchases for them.

    ``load_events`` takes a DataFrame of days and must return at least all events on those days, including new ones.
    """
    window_days = math.ceil(window / timedelta(days=1))

    def find_events_in_range(
        timestamp_col: str, anchor_events: DataFrame, offset_days: int
    ) -> DataFrame:
        days_to_load = (
            anchor_events.select("day")
            .distinct()
            .select(F.explode(F.sequence("day", F.col("day") + offset_days)))
        )
        candidates = load_events(days_to_load.toDF("day")).filter(
            F.col(timestamp_col).isNotNull()
        )
        earliest = F.min("day") + min(offset_days, 0)
        latest = F.max("day") + max(offset_days, 0)
        user_date_ranges = anchor_events.groupBy("user_id").agg(
            earliest.alias("earliest"), latest.alias("latest")
        )
        return lookup_join(candidates, user_date_ranges, ["user_id"]).filter(
            "day BETWEEN earliest AND latest"
        )

    affected_requests = find_events_in_range("requested_at", new_events, -window_days)
    requests = materialize(
        affected_requests.select(
            "request_id", "user_id", "requested_at", "day"
        ).distinct()
    )
    return requests, find_events_in_range("received_at", requests, window_days)
