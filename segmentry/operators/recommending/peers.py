"""Per-cluster purchase statistics: the collaborative filtering signal behind recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.numbers import sum_counts
from segmentry.operators import purchases
from segmentry.operators.common.sizing import as_lookup, materialize


def course_popularity(enrollments: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the enrollment count, distinct buyers and popularity rank of each purchased course per cluster."""
    popularity_window = Window.partitionBy("cluster_id").orderBy(
        F.desc("peer_popularity"), "course_id"
    )
    return (
        purchases.course_ownership(enrollments)
        .join(clusters, "user_id")
        .groupBy("cluster_id", "course_id")
        .agg(
            F.sum("enrollment_count").alias("peer_popularity"),
            F.count("*").alias("buyer_count"),
        )
        .withColumn("popularity_rank", F.row_number().over(popularity_window))
    )


def peer_statistics(enrollments: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each clustered learner's peer count and those peers' enrollment and course counts.

    Avoids a self-join by computing each metric as the cluster total minus the learner's own contribution.
    """
    purchase_counts = purchases.aggregate_purchases(enrollments).select(
        "user_id", "course_id", "enrollment_count"
    )
    user_courses = materialize(clusters.join(purchase_counts, "user_id", "left"))
    cluster_courses = materialize(
        user_courses.filter(F.col("course_id").isNotNull())
        .groupBy("cluster_id", "course_id")
        .agg(F.when(F.count("*") == 1, F.min("user_id")).alias("only_buyer"))
    )
    cluster_totals = (
        clusters.groupBy("cluster_id")
        .agg(F.count("*").alias("cluster_users"))
        .join(
            user_courses.groupBy("cluster_id").agg(
                sum_counts("enrollment_count").alias("cluster_rows")
            ),
            "cluster_id",
        )
        .join(
            cluster_courses.groupBy("cluster_id").agg(
                F.count("*").alias("cluster_courses")
            ),
            "cluster_id",
            "left",
        )
    )
    sole_buyer_counts = cluster_courses.groupBy(
        F.col("only_buyer").alias("user_id")
    ).agg(F.count("*").alias("sole_courses"))
    user_totals = user_courses.groupBy("user_id", "cluster_id").agg(
        sum_counts("enrollment_count").alias("own_rows"),
        F.count("course_id").alias("own_courses"),
    )
    return (
        user_totals.join(as_lookup(cluster_totals), "cluster_id")
        .join(as_lookup(sole_buyer_counts), "user_id", "left")
        .fillna({"cluster_courses": 0, "sole_courses": 0})
        .select(
            "user_id",
            "cluster_id",
            (F.col("cluster_users") - 1).alias("peer_count"),
            (F.col("cluster_rows") - F.col("own_rows")).alias("peer_enrollments"),
            (F.col("cluster_courses") - F.col("sole_courses")).alias("peer_courses"),
            (F.col("cluster_courses") - F.col("own_courses")).alias("new_peer_courses"),
        )
    )
