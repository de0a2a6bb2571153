"""Step-by-step recommendations for a single learner.

A single learner's candidates are bounded by the catalogue size, so all of them are scored. Each step can also be
called on its own to explain how a recommendation list was produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.operators import purchases
from segmentry.operators.common.ordering import top_n_rows
from segmentry.operators.explorer import filter_by_user
from segmentry.operators.recommending.scoring import (
    SCALING_BOUND_COLUMNS,
    DEFAULT_TOP_N,
    HYBRID_WEIGHTS,
    LIST_COLUMNS,
    BlendWeights,
    ranking_sort_key,
    with_score,
)
from segmentry.operators.recommending.tastes import with_preferences


def segment_peers(clusters: DataFrame, user_id: str) -> DataFrame:
    """Return the other users in the learner's cluster, or no rows if the learner has no cluster."""
    user_cluster_id = filter_by_user(clusters, user_id).select("cluster_id").scalar()
    return clusters.filter(
        (F.col("cluster_id") == user_cluster_id) & (F.col("user_id") != user_id)
    ).select("user_id")


def peer_purchases(df: DataFrame, clusters: DataFrame, user_id: str) -> DataFrame:
    """Filter raw or aggregated purchases to those made by the learner's peers."""
    return df.join(segment_peers(clusters, user_id), "user_id", "left_semi")


def candidate_courses(
    courses: DataFrame, enrollments: DataFrame, user_id: str
) -> DataFrame:
    """Return the catalogue courses for which the learner has no enrollment."""
    return courses.join(
        purchases.course_ownership(filter_by_user(enrollments, user_id)),
        "course_id",
        "left_anti",
    )


def with_peer_popularity(
    courses: DataFrame, enrollments: DataFrame, clusters: DataFrame, user_id: str
) -> DataFrame:
    """Add each course's enrollment count among the learner's peers, or 0 if no peer bought it."""
    peer_courses = peer_purchases(
        purchases.course_ownership(enrollments), clusters, user_id
    )
    popularity = peer_courses.groupBy("course_id").agg(
        F.sum("enrollment_count").alias("peer_popularity")
    )
    return courses.join(popularity, "course_id", "left").fillna({"peer_popularity": 0})


def recommend(
    courses: DataFrame,
    enrollments: DataFrame,
    clusters: DataFrame,
    user_id: str,
    top_n: int = DEFAULT_TOP_N,
    weights: BlendWeights = HYBRID_WEIGHTS,
) -> DataFrame:
    """Return the learner's top unowned courses, or no rows if they have no cluster or own every course."""
    candidates = with_peer_popularity(
        candidate_courses(courses, enrollments, user_id), enrollments, clusters, user_id
    )
    learner = with_preferences(
        filter_by_user(clusters, user_id), filter_by_user(enrollments, user_id), courses
    )
    return _rank_top_n(
        candidates.withColumn("user_id", F.lit(user_id)).join(learner, "user_id"),
        top_n,
        weights,
    )


def recommend_from_candidates(
    learners: DataFrame,
    cluster_candidates: DataFrame,
    user_id: str,
    top_n: int = DEFAULT_TOP_N,
    weights: BlendWeights = HYBRID_WEIGHTS,
) -> DataFrame:
    """Return the same list as :func:`recommend` from a recommender's two tables, without reading the purchase log."""
    # Safe to broadcast: there is one row per user id.
    candidates = cluster_candidates.join(
        F.broadcast(filter_by_user(learners, user_id)), "cluster_id"
    )
    return _rank_top_n(
        candidates.filter("NOT array_contains(holdings.course_id, course_id)"),
        top_n,
        weights,
    )


def _rank_top_n(candidates: DataFrame, top_n: int, weights: BlendWeights) -> DataFrame:
    bound_exprs = (
        agg_fn(column)
        for column in ("peer_popularity", "course_rating")
        for agg_fn in (F.min, F.max)
    )
    bounds = {
        name: expr.over(Window.partitionBy("user_id"))
        for name, expr in zip(SCALING_BOUND_COLUMNS, bound_exprs, strict=True)
    }
    scored = with_score(
        candidates.withColumns(bounds), weights, F.col("preferred_category")
    )
    return top_n_rows(scored, [ranking_sort_key()], max(top_n, 0), "list_rank").select(
        *LIST_COLUMNS
    )
