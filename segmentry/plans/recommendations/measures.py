"""Jobs that evaluate recommendation quality, coverage and predictive accuracy, and compare alternative models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.dates import is_before
from segmentry.operators import purchases
from segmentry.operators.common.sizing import materialize
from segmentry.operators.recommending import collaborative, evaluation
from segmentry.operators.recommending.hybrid import HybridRecommender
from segmentry.operators.recommending.scoring import (
    DEFAULT_TOP_N,
    HYBRID_WEIGHTS,
    BlendWeights,
)
from segmentry.plans.recommendations.lists import build_current_recommender
from segmentry.sources.files import write_parquet
from segmentry.sources.folders import job_folder
from segmentry.sources.tables import Tables

log = logging.getLogger(__name__)

HOLDOUT_FROM = "2025-10-01"
BLENDS = {
    "hybrid": HYBRID_WEIGHTS,
    "collaborative": BlendWeights(1.0, 0.0, 0.0),
    "content": BlendWeights(0.0, 0.6, 0.4),
}


def recommendation_list_kpis(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the length, mean rating and top score of every clustered learner's recommendation list."""
    tables = Tables(spark, data_dir)
    return evaluation.list_kpis(
        build_current_recommender(tables).recommend(top_n), tables.clusters
    )


def recommendation_course_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each course is recommended, including courses that never are."""
    tables = Tables(spark, data_dir)
    return evaluation.course_exposure(
        build_current_recommender(tables).recommend(), tables.courses
    )


def recommendation_holdout_evaluation(
    spark: SparkSession, data_dir: str, holdout_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Evaluate per cluster how well recommendations from earlier purchases predict held-out first-time purchases."""
    tables = Tables(spark, data_dir)
    train_df = purchases.filter_valid_dates(tables.enrollments).filter(
        is_before(F.col("enrolled_on"), holdout_from)
    )
    first_purchases = evaluation.first_purchases(
        tables.enrollments, tables.courses, holdout_from
    )
    holdout_df = first_purchases.filter("is_held_out").join(tables.clusters, "user_id")
    recommendations = HybridRecommender(
        tables.courses, train_df, tables.clusters
    ).recommend()
    return evaluation.ranking_quality(
        recommendations, holdout_df, DEFAULT_TOP_N, by=["cluster_id"]
    )


def blend_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hybrid recommender with its purely collaborative and purely content-based variants, per cluster."""
    tables = Tables(spark, data_dir)
    recommendations = build_current_recommender(tables).lists_by_blend(BLENDS)
    return evaluation.compare_blends(
        recommendations, tables.courses, list(BLENDS), baseline="hybrid"
    )


def collaborative_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
    holdout_from: str = HOLDOUT_FROM,
) -> DataFrame:
    """Generate personalized recommendations by matrix factorisation, as a challenger to the cluster-based model.

    The model is trained only on purchases before ``holdout_from``. Holdout metrics are written to ``quality.parquet``.
    """
    tables = Tables(spark, data_dir)
    first_purchases = evaluation.first_purchases(
        tables.enrollments, tables.courses, holdout_from
    )
    interactions = materialize(
        first_purchases.join(tables.learners, "user_id", "left_semi")
    )
    recommendations = materialize(
        collaborative.recommend(interactions.filter("NOT is_held_out"), top_n)
    )
    holdout_df = interactions.filter("is_held_out").join(
        recommendations.filter("list_rank = 1"), "user_id", "left_semi"
    )
    metrics = evaluation.ranking_quality(recommendations, holdout_df, top_n)
    report = write_parquet(
        metrics, job_folder(spark, output_dir, "collaborative"), "quality.parquet"
    )
    log.info("Collaborative lists on later purchases: %s", report.first().asDict())
    return recommendations
