"""Scoring of candidate courses for a learner."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.functions.numbers import min_max_scale, round_half_even
from segmentry.operators.purchases import COURSE_ATTRIBUTES

DEFAULT_TOP_N = 5
LIST_COLUMNS = (
    "user_id",
    "list_rank",
    "course_id",
    *COURSE_ATTRIBUTES,
    "peer_popularity",
    "score",
)

# Min-max scaling bounds for popularity and rating, computed over each learner's own candidates.
SCALING_BOUND_COLUMNS = ("min_popularity", "max_popularity", "min_rating", "max_rating")


@dataclass(frozen=True)
class BlendWeights:
    """Weights for the peer popularity, course rating and preferred category match signals."""

    popularity: float = 0.5
    rating: float = 0.3
    match: float = 0.2

    def __post_init__(self) -> None:
        if min(self.popularity, self.rating, self.match) < 0:
            raise InvalidOptionError(f"Weights must not be negative: {self}")


HYBRID_WEIGHTS = BlendWeights()


def category_match(preferred_category: Column) -> Column:
    """Return 1 if the course is in ``preferred_category``, otherwise 0 (including when either category is null)."""
    return F.when(F.col("course_category") == preferred_category, 1).otherwise(0)


def with_score(
    candidates: DataFrame, weights: BlendWeights, preferred_category: Column
) -> DataFrame:
    """Add the three signals and their weighted ``score``. ``candidates`` must have the scaling bound columns.

    Unrated courses get a null score.
    """
    signals = candidates.withColumns(
        {
            "popularity_norm": min_max_scale(
                F.col("peer_popularity"),
                F.col("min_popularity"),
                F.col("max_popularity"),
            ),
            "rating_norm": min_max_scale(
                F.col("course_rating"), F.col("min_rating"), F.col("max_rating")
            ),
            "category_match": category_match(preferred_category),
        }
    )
    weighted_sum = (
        F.col("popularity_norm") * float(weights.popularity)
        + F.col("rating_norm") * float(weights.rating)
        + F.col("category_match") * float(weights.match)
    )
    return signals.withColumn("score", round_half_even(weighted_sum, 4))


def ranking_sort_key() -> Column:
    """Return a struct that sorts courses by descending score (unrated courses last), then by ``course_id``."""
    return F.struct(
        F.coalesce(-F.col("score"), F.lit(float("inf"))).alias("shortfall"), "course_id"
    )
