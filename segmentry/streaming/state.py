"""Stateful transformations for streams in update mode.

Both are streaming aggregations, which partially aggregate rows before the shuffle. ``dropDuplicates`` and per-key
Python state would instead send every row of a hot key to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.literals import array_literal
from segmentry.operators import purchases
from segmentry.operators.common.sizing import collect_bounded
from segmentry.operators.features import simple_aggregate_specs
from segmentry.operators.preferences import standing


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch in which it first arrives, no matter how late its duplicates are.

    In a streaming query, ``current_timestamp`` is the batch timestamp and does not change on replay. A row is
    therefore new if and only if all its occurrences have the same timestamp.
    """
    grouped = df.withColumn("seen_at", F.current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def running_buyer_totals(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Emit cumulative totals for every buyer who appears in a micro-batch.

    Each buyer's state holds a few sums, a count and first enrollment date per catalogue category and level, and
    their set of course ids. It does not grow with row count, and a batch only updates the state of its own buyers.
    """
    courses, category_standings = _build_preference_slots(courses, "course_category")
    courses, level_standings = _build_preference_slots(courses, "course_level")
    return (
        purchases.to_single_row_aggregates(enrollments)
        .join(courses, "course_id", "left")
        .groupBy("user_id")
        .agg(
            *(
                agg_func(input_expr).alias(name)
                for name, agg_func, input_expr in simple_aggregate_specs()
            ),
            F.size(F.collect_set("course_id")).cast("bigint").alias("total_courses"),
            F.size(category_standings).cast("bigint").alias("total_categories"),
            F.array_min(category_standings).alias("top_category"),
            F.array_min(level_standings).alias("top_level"),
        )
    )


def _build_preference_slots(
    courses: DataFrame, column: str
) -> tuple[DataFrame, Column]:
    """Return ``courses`` with a slot index for ``column``, and an aggregate of sort keys for the purchased values."""
    distinct_values = collect_bounded(
        courses.select(column).dropna().distinct(), f"values of {column}"
    )
    values = sorted(row[0] for row in distinct_values) or [None]
    value_array = array_literal(values, "string")
    slot_column = f"{column}_slot"

    def aggregate_per_slot(sql_template: str) -> Column:
        aggregates = (
            sql_template.format(in_slot=f"{slot_column} = {index}")
            for index in range(1, len(values) + 1)
        )
        return F.expr(f"array({', '.join(aggregates)})")

    slots = F.arrays_zip(
        value_array.alias("value"),
        aggregate_per_slot("count_if({in_slot})").alias("rows"),
        aggregate_per_slot("min(if({in_slot}, first_enrolled_on, NULL))").alias(
            "first_day"
        ),
    )
    purchased_slots = F.filter(slots, lambda entry: entry["rows"] > 0)
    standings = F.transform(
        purchased_slots,
        lambda entry: standing(entry["value"], entry["rows"], entry["first_day"]),
    )
    return (
        courses.withColumn(slot_column, F.array_position(value_array, F.col(column))),
        standings,
    )
