"""Segment-aware marketing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.clustering.naming import (
    EXPLORERS,
    PREMIUM,
    SPECIALISTS,
    with_segment_name,
)
from segmentry.operators.profiling import union_all
from segmentry.operators.recommending import promotions
from segmentry.plans.concurrency import side_by_side
from segmentry.plans.population import segment_profiles
from segmentry.plans.recommendations.lists import build_current_recommender
from segmentry.sources.files import write_parquet
from segmentry.sources.folders import job_folder
from segmentry.sources.tables import Tables


def segment_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's category affinity relative to the platform as a whole."""
    tables = Tables(spark, data_dir)
    return promotions.category_affinity(
        tables.enrollments, tables.courses, tables.clusters
    )


def category_bridge_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one course to each specialist from a related category they have not purchased from."""
    tables = Tables(spark, data_dir)
    specialist_cluster = segment_profiles(tables).filter(
        F.col("segment_name") == SPECIALISTS
    )
    specialists = tables.clusters.join(specialist_cluster, "cluster_id", "left_semi")
    return promotions.recommend_cross_category_courses(
        tables.learners, tables.courses, tables.enrollments, specialists
    )


def cross_category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-category course pairs that are frequently co-purchased within a cluster, for bundle offers."""
    tables = Tables(spark, data_dir)
    return promotions.course_bundles(
        tables.enrollments, tables.courses, tables.clusters
    )


def segment_campaign_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select one offer for every registered, clustered learner based on their segment.

    Explorers get their cluster's most co-purchased bundle, premium learners their top-scoring certification, and
    specialists a course from a related category. Everyone else, and anyone with no such offer, gets their top course.
    Owned courses are never offered. ``offers.parquet`` is overwritten and partitioned by segment.
    """
    tables = Tables(spark, data_dir)
    profiles, recommender = side_by_side(
        spark,
        lambda: segment_profiles(tables),
        lambda: build_current_recommender(tables),
    )
    cluster_ids = dict(profiles.select("segment_name", "cluster_id").collect())

    def filter_by_segment(df: DataFrame, segment_name: str) -> DataFrame:
        return df.filter(F.col("cluster_id") == cluster_ids.get(segment_name))

    def to_offers(courses: DataFrame, offer_kind: str) -> DataFrame:
        return courses.select(
            "user_id",
            F.array("course_id").alias("course_ids"),
            F.lit(offer_kind).alias("offer_kind"),
        )

    def build_bundle_offers() -> DataFrame:
        explorers = filter_by_segment(tables.clusters, EXPLORERS)
        owned_courses = promotions.explode_owned_courses(
            filter_by_segment(recommender.learners, EXPLORERS)
        )
        bundles = promotions.course_bundles(
            tables.enrollments, tables.courses, explorers, held=owned_courses
        )
        best_bundles = promotions.best_unowned_bundles(
            filter_by_segment(recommender.learners, EXPLORERS), bundles
        )
        return best_bundles.withColumn("offer_kind", F.lit("bundle"))

    def build_certification_offers() -> DataFrame:
        premium = filter_by_segment(recommender.learners, PREMIUM)
        is_certification = F.col("course_type") == "Certification"
        return to_offers(
            recommender.recommend(1, learners=premium, among=is_certification),
            "certification",
        )

    def build_cross_category_offers() -> DataFrame:
        specialists = filter_by_segment(tables.clusters, SPECIALISTS)
        owned_courses = promotions.explode_owned_courses(
            filter_by_segment(recommender.learners, SPECIALISTS).dropDuplicates(
                ["user_id"]
            )
        )
        recommendations = promotions.recommend_cross_category_courses(
            tables.learners,
            tables.courses,
            tables.enrollments,
            specialists,
            owned_courses,
        )
        return to_offers(recommendations, "bridge")

    def build_general_offers() -> DataFrame:
        return to_offers(recommender.recommend(1), "general")

    candidates = union_all(
        side_by_side(
            spark,
            build_bundle_offers,
            build_certification_offers,
            build_cross_category_offers,
            build_general_offers,
        )
    )
    best_offer = F.min_by(
        F.struct("offer_kind", "course_ids"), F.col("offer_kind") == "general"
    )
    audience = with_segment_name(
        tables.learners.join(tables.clusters, "user_id"), profiles
    )
    offers = audience.join(
        candidates.groupBy("user_id").agg(best_offer.alias("offer")), "user_id", "left"
    ).select(
        "user_id",
        "email",
        "segment_name",
        F.coalesce("offer.offer_kind", F.lit("none")).alias("offer_kind"),
        F.coalesce("offer.course_ids", F.array()).alias("course_ids"),
    )
    return write_parquet(
        offers,
        job_folder(spark, output_dir, "offers"),
        "offers.parquet",
        partition_by="segment_name",
    )
