"""Learner features used by the recommender: owned courses and preferred category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators import purchases
from segmentry.operators.preferences import (
    BUYER_KEY,
    gather_buyers,
    buyer_value_window,
    preference_sort_key,
)


def with_preferences(
    users: DataFrame, enrollments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Add ``preferred_category`` and ``holdings``, each user's owned catalogue courses with their enrollment counts.

    The ``holdings`` array is bounded by the catalogue size, regardless of how many enrollments the user has.
    ``preferred_owned`` is the number of owned courses in the preferred category.
    """
    owned_in_category = F.count("*").over(buyer_value_window("course_category"))
    preferences = (
        gather_buyers(
            purchases.aggregate_purchases_by_buyer(enrollments), courses, "inner"
        )
        .withColumns(
            {
                "standing": preference_sort_key("course_category"),
                "owned": owned_in_category,
            }
        )
        .groupBy(*BUYER_KEY)
        .agg(
            F.min("standing")["value"].alias("preferred_category"),
            F.min_by("owned", "standing").alias("preferred_owned"),
            F.collect_list(F.struct("course_id", "enrollment_count")).alias("holdings"),
        )
        .drop("buyer_hash")
    )
    return users.join(preferences, "user_id", "left").withColumn(
        "holdings", F.coalesce("holdings", F.array())
    )
