"""Jobs that explain recommendations: course ownership, peers, popularity, scaling bounds and score components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import purchases
from segmentry.operators.recommending import peers
from segmentry.operators.recommending.scoring import SCALING_BOUND_COLUMNS
from segmentry.plans.recommendations.lists import build_current_recommender
from segmentry.sources.tables import Tables


def owned_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses each account already owns, which are excluded from its recommendations."""
    return purchases.course_ownership(Tables(spark, data_dir).enrollments)


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the peers, peer purchases and peer courses that each clustered learner's recommendations are based on."""
    tables = Tables(spark, data_dir)
    return peers.peer_statistics(tables.enrollments, tables.clusters)


def peer_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank courses by purchase count within each cluster. This is the recommender's collaborative signal."""
    tables = Tables(spark, data_dir)
    return peers.course_popularity(tables.enrollments, tables.clusters)


def candidate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clustered learner's candidate course counts and the bounds used to normalize their scores."""
    recommender = build_current_recommender(Tables(spark, data_dir))
    candidate_stats = recommender.with_bounds(
        recommender.with_candidate_counts(recommender.learners)
    )
    return candidate_stats.select(
        "user_id", "candidate_count", "matching_count", *SCALING_BOUND_COLUMNS
    )


def recommendation_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recommendation with the three signals that make up its score."""
    recommendations = build_current_recommender(Tables(spark, data_dir)).recommend()
    signal_columns = ("popularity_norm", "rating_norm", "category_match")
    return recommendations.select(
        "user_id", "list_rank", "course_id", *signal_columns, "score"
    )
