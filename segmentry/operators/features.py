"""Behavioural features: each learner's purchase volume, diversity, depth and cadence.

Features are computed in three steps so that batch, incremental and streaming jobs share one definition:
aggregate the enrollment log by buyer and course, roll those aggregates up into *buyer totals*, and derive the
features from the totals.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.numbers import safe_divide, round_half_even
from segmentry.operators import purchases
from segmentry.operators.preferences import (
    BUYER_KEY,
    gather_buyers,
    buyer_value_window,
    preference_sort_key,
)

NO_PREFERENCE = "None"

# Weight of a purchase at each course level in the learning depth index.
LEVEL_DEPTH = {"Beginner": 0.0, "Intermediate": 0.5, "Advanced": 1.0}

# The ten features in output order, with their defaults for a learner with no purchases.
FEATURE_DEFAULTS = {
    "total_courses": 0,
    "total_categories": 0,
    "avg_spend": 0.0,
    "total_spend": 0.0,
    "avg_rating": 0.0,
    "diversity_score": 0.0,
    "depth_index": 0.0,
    "preferred_category": NO_PREFERENCE,
    "preferred_level": NO_PREFERENCE,
    "cadence_days": 0.0,
}
FEATURES = tuple(FEATURE_DEFAULTS)
NUMERIC_FEATURES = (
    "age",
    *(name for name, default in FEATURE_DEFAULTS.items() if default != NO_PREFERENCE),
)
LEARNER_DETAILS = ("user_id", "user_name", "age", "gender")

# Ratings are summed in tenths of a star. These are whole numbers, so the sum does not depend on row order.
_RATING_SCALE_FACTOR = 10.0


def _level_depth() -> Column:
    """Map the course level to its depth weight, or to null if the level is unknown."""
    return F.coalesce(
        *(
            F.when(F.col("course_level") == level, depth)
            for level, depth in LEVEL_DEPTH.items()
        )
    )


class AggregateSpec(NamedTuple):
    """The definition of one buyer total: its column name, aggregate function and per-row input expression."""

    name: str
    combine: Callable[[Column | str], Column]
    contribution: Column


def simple_aggregate_specs() -> list[AggregateSpec]:
    """Return the specs whose input depends only on a single buyer-course aggregate joined to its course."""
    row_count = F.col("enrollment_count")
    rating = F.col("course_rating")
    depth = _level_depth()
    return [
        AggregateSpec("rows_seen", F.sum, row_count),
        AggregateSpec("priced_rows", F.sum, F.col("priced_count")),
        AggregateSpec("total_spend", F.sum, F.col("spend")),
        AggregateSpec("rated_rows", F.sum, F.when(rating.isNotNull(), row_count)),
        AggregateSpec(
            "rating_tenths", F.sum, rating * _RATING_SCALE_FACTOR * row_count
        ),
        AggregateSpec("levelled_rows", F.sum, F.when(depth.isNotNull(), row_count)),
        AggregateSpec("depth_sum", F.sum, depth * row_count),
        AggregateSpec("first_day", F.min, F.col("first_enrolled_on")),
        AggregateSpec("last_day", F.max, F.col("last_enrolled_on")),
    ]


def _with_aggregate_inputs(
    purchase_aggs: DataFrame, courses: DataFrame, period_col: str | None = None
) -> tuple[DataFrame, list[AggregateSpec]]:
    """Add one input column per buyer total, and return the result along with the aggregate specs.

    With ``period_col``, each row's windows include only rows up to and including its own period.
    """
    order_by = period_col or F.lit(0)
    category_window, level_window = (
        buyer_value_window(column).orderBy(order_by)
        for column in ("course_category", "course_level")
    )
    is_new_course = F.col("course_id").isNotNull()
    if period_col:
        is_new_course &= (
            F.row_number().over(buyer_value_window("course_id").orderBy(period_col))
            == 1
        )
    is_new_category = F.col("course_category").isNotNull() & (
        F.row_number().over(category_window) == 1
    )
    specs = [
        *simple_aggregate_specs(),
        AggregateSpec("total_courses", F.sum, is_new_course.cast("int")),
        AggregateSpec("total_categories", F.sum, is_new_category.cast("int")),
        AggregateSpec(
            "top_category",
            F.min,
            preference_sort_key("course_category", category_window),
        ),
        AggregateSpec(
            "top_level", F.min, preference_sort_key("course_level", level_window)
        ),
    ]
    return (
        gather_buyers(purchase_aggs, courses).withColumns(
            {spec.name: spec.contribution for spec in specs}
        ),
        specs,
    )


def buyer_totals(purchase_aggs: DataFrame, courses: DataFrame) -> DataFrame:
    """Aggregate to one row per buyer: sums, distinct counts, first and last day, ``top_category`` and ``top_level``."""
    inputs_df, specs = _with_aggregate_inputs(purchase_aggs, courses)
    return inputs_df.groupBy(*BUYER_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func, _ in specs)
    )


def cumulative_buyer_totals(
    purchase_aggs: DataFrame, courses: DataFrame, period_col: str
) -> DataFrame:
    """Compute each buyer's running totals from per-period aggregates, for every period in which they have rows.

    Additional rows can only lower a value's preference sort key, so the running minimum is the current preference.
    """
    inputs_df, specs = _with_aggregate_inputs(purchase_aggs, courses, period_col)
    cumulative_window = Window.partitionBy(*BUYER_KEY).orderBy(period_col)
    running_totals = (
        agg_func(agg_func(name)).over(cumulative_window).alias(name)
        for name, agg_func, _ in specs
    )
    return inputs_df.groupBy(*BUYER_KEY, period_col).agg(*running_totals)


def mean_spend() -> Column:
    """Compute the mean purchase amount from buyer totals, ignoring null amounts."""
    return safe_divide(F.col("total_spend"), F.col("priced_rows"))


def mean_rating() -> Column:
    """Compute the mean course rating from buyer totals, ignoring null ratings."""
    return safe_divide(
        F.col("rating_tenths"), F.col("rated_rows") * _RATING_SCALE_FACTOR
    )


def feature_columns(courses: DataFrame) -> list[Column]:
    """Build the ten feature expressions over buyer totals, replacing nulls with their defaults.

    Diversity is the fraction of all catalogue categories, including those with no sales, that the learner has bought
    from. Depth ranges from 0 (only beginner courses) to 1 (only advanced courses). Cadence is the number of days
    between the first and last purchase, at least one, divided by the number of distinct courses.
    """
    num_categories = courses.agg(F.size(F.collect_set("course_category"))).scalar()
    span_days = F.datediff("last_day", "first_day")
    cadence = F.greatest(span_days, F.lit(1)) / F.greatest("total_courses", F.lit(1))
    feature_exprs = {
        "total_courses": F.col("total_courses"),
        "total_categories": F.col("total_categories"),
        "avg_spend": mean_spend(),
        "total_spend": F.col("total_spend").cast("double"),
        "avg_rating": mean_rating(),
        "diversity_score": round_half_even(
            safe_divide(F.col("total_categories"), num_categories), 3
        ),
        "depth_index": round_half_even(
            safe_divide(F.col("depth_sum"), F.col("levelled_rows")), 3
        ),
        "preferred_category": F.col("top_category.value"),
        "preferred_level": F.col("top_level.value"),
        "cadence_days": F.when(span_days.isNotNull(), round_half_even(cadence, 1)),
    }
    return [
        F.coalesce(feature_exprs[name], F.lit(default)).alias(name)
        for name, default in FEATURE_DEFAULTS.items()
    ]


def learner_features(
    learners: DataFrame, courses: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Return the name, age, gender and ten features of every registered learner."""
    totals = buyer_totals(
        purchases.aggregate_purchases_by_buyer(enrollments, wanted=learners), courses
    )
    return learners.join(totals, "user_id", "left").select(
        *LEARNER_DETAILS, *feature_columns(courses)
    )


def level_mix(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Count each buyer's purchases per level, with unknown levels as ``other_level``, and add ``depth_index``."""
    return (
        enrollments.filter(F.col("user_id").isNotNull())
        .join(courses, "course_id", "left")
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(F.col("course_level") == level).alias(level.lower())
                for level in LEVEL_DEPTH
            ),
            F.count_if(_level_depth().isNull()).alias("other_level"),
            F.zeroifnull(round_half_even(F.avg(_level_depth()), 3)).alias(
                "depth_index"
            ),
        )
    )
