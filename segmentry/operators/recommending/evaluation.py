"""Evaluation metrics for recommendation lists: summary statistics, changes between runs and ranking quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.dates import is_before
from segmentry.functions.numbers import safe_divide, sum_counts
from segmentry.operators import purchases


def list_kpis(recommendations_df: DataFrame, learners_df: DataFrame) -> DataFrame:
    """Compute the length, mean rating and top score of every learner's list, including empty lists.

    Triggers a count of the learners to bound the number of lists aggregated per task.
    """
    num_partitions = purchases.task_count(learners_df.sparkSession, learners_df.count())
    kpis_df = (
        recommendations_df.select("user_id", "course_rating", "score")
        .repartition(num_partitions, "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("recommendation_count"),
            F.avg("course_rating").alias("avg_rating"),
            F.max("score").alias("top_score"),
        )
    )
    learner_ids_df = learners_df.select("user_id").repartition(
        num_partitions, "user_id"
    )
    return learner_ids_df.join(kpis_df, "user_id", "left").fillna(
        {"recommendation_count": 0}
    )


def course_exposure(recommendations_df: DataFrame, courses_df: DataFrame) -> DataFrame:
    """Compute how often each catalogue course is recommended, how often it ranks first and its cluster reach."""
    per_cluster_df = recommendations_df.groupBy("course_id", "cluster_id").agg(
        F.count("*").alias("shown"),
        F.count_if(F.col("list_rank") == 1).alias("shown_first"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored"),
    )
    per_course_df = (
        courses_df.join(per_cluster_df, "course_id", "left")
        .groupBy("course_id", "course_category")
        .agg(
            sum_counts("shown").alias("times_recommended"),
            sum_counts("shown_first").alias("times_first"),
            F.count("cluster_id").alias("clusters_reached"),
            safe_divide(F.sum("score_sum"), F.sum("scored")).alias("mean_score"),
        )
    )
    # The unpartitioned window is safe because there is only one row per catalogue course.
    total_recommendations = F.sum("times_recommended").over(Window.partitionBy())
    return per_course_df.withColumn(
        "exposure_share", safe_divide(F.col("times_recommended"), total_recommendations)
    )


def list_changes(
    old_recommendations_df: DataFrame, new_recommendations_df: DataFrame
) -> DataFrame:
    """Return the courses that were added to, dropped from or moved within each list.

    Both inputs are counted to bound the partition size of the join, so they should be materialized.
    """
    old_df = old_recommendations_df.select(
        "user_id", "course_id", F.col("list_rank").alias("old_rank")
    )
    new_df = new_recommendations_df.select(
        "user_id", "course_id", F.col("list_rank").alias("new_rank")
    )
    change_kind = (
        F.when(F.col("old_rank").isNull(), "added")
        .when(F.col("new_rank").isNull(), "dropped")
        .otherwise("moved")
    )
    join_keys = ["user_id", "course_id"]
    num_partitions = purchases.task_count(
        old_df.sparkSession, old_df.union(new_df).count()
    )
    return (
        old_df.repartition(num_partitions, *join_keys)
        .join(new_df.repartition(num_partitions, *join_keys), join_keys, "full")
        .filter(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
        .withColumn("change_kind", change_kind)
    )


def first_purchases(
    enrollments_df: DataFrame, courses_df: DataFrame, split_date: str
) -> DataFrame:
    """Return each buyer's distinct catalogue courses with a valid purchase date.

    ``is_held_out`` is true if the course was first bought on or after ``split_date``.
    """
    valid_df = purchases.filter_valid_dates(enrollments_df).join(
        courses_df, "course_id", "left_semi"
    )
    is_held_out = ~is_before(F.col("first_enrolled_on"), split_date)
    return purchases.course_ownership(valid_df).select(
        "user_id", "course_id", is_held_out.alias("is_held_out")
    )


def ranking_quality(
    recommendations_df: DataFrame,
    targets_df: DataFrame,
    top_n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute hit rate, precision, recall and mean reciprocal rank over the users who have targets."""
    per_user_df = (
        targets_df.join(
            recommendations_df.select("user_id", "course_id", "list_rank"),
            ["user_id", "course_id"],
            "left",
        )
        .groupBy("user_id", *by)
        .agg(
            F.count("*").alias("targets"),
            F.count("list_rank").alias("hits"),
            F.min("list_rank").alias("first_hit"),
        )
    )
    return per_user_df.groupBy(*by).agg(
        F.count("*").alias("users_evaluated"),
        sum_counts("hits").alias("hits"),
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
        safe_divide(F.sum("hits"), F.count("*") * top_n).alias(f"precision_at_{top_n}"),
        F.avg(F.col("hits") / F.col("targets")).alias(f"recall_at_{top_n}"),
        F.avg(F.zeroifnull(1.0 / F.col("first_hit"))).alias("mean_reciprocal_rank"),
    )


def compare_blends(
    blend_recommendations_df: DataFrame,
    courses_df: DataFrame,
    blends: Sequence[str],
    baseline: str,
) -> DataFrame:
    """Compute course coverage, mean rating, category match rate and overlap with ``baseline`` per blend and cluster."""
    blend_structs = F.array(
        *(
            F.struct(F.lit(name).alias("blend"), F.col(name).alias("picks"))
            for name in blends
        )
    )
    per_course_df = (
        blend_recommendations_df.select(
            "cluster_id", "preferred_category", baseline, F.inline(blend_structs)
        )
        .withColumn("course_id", F.explode("picks"))
        .join(courses_df, "course_id")
        .groupBy("blend", "cluster_id", "course_id", "course_rating")
        .agg(
            F.count("*").alias("shown"),
            F.count_if(F.col("course_category") == F.col("preferred_category")).alias(
                "matching"
            ),
            F.count_if(F.array_contains(baseline, F.col("course_id"))).alias("shared"),
        )
    )
    rated_count = F.when(F.col("course_rating").isNotNull(), F.col("shown"))
    return per_course_df.groupBy("blend", "cluster_id").agg(
        F.sum("shown").alias("recommendation_count"),
        F.count("*").alias("distinct_courses"),
        safe_divide(
            F.sum(F.col("course_rating") * rated_count), F.sum(rated_count)
        ).alias("avg_rating"),
        safe_divide(F.sum("matching"), F.sum("shown")).alias("match_share"),
        safe_divide(F.sum("shared"), F.sum("shown")).alias(f"{baseline}_overlap"),
    )
