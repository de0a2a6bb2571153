"""Cluster quality and drift metrics, used to decide when the current model needs retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentry.functions.numbers import safe_divide, sum_counts
from segmentry.operators import timelines
from segmentry.operators.clustering.naming import with_segment_name
from segmentry.operators.clustering.silhouette import cluster_silhouettes
from segmentry.operators.common.sizing import materialize
from segmentry.plans.concurrency import side_by_side
from segmentry.plans.population import Population
from segmentry.sources.tables import Tables


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every learner with a known age, including new learners, to the nearest current centroid."""
    assignments = Population(Tables(spark, data_dir)).relabelled()
    return assignments.select("user_id", "stored_cluster_id", "cluster_id", "distance")


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and distance to the nearest centroid per cluster, plus a total row with a null cluster id."""
    per_cluster = materialize(
        Population(Tables(spark, data_dir))
        .relabelled()
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("learner_count"),
            F.sum(F.pow("distance", 2)).alias("inertia"),
            F.avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    total = per_cluster.agg(
        sum_counts("learner_count").alias("learner_count"),
        F.sum("inertia").alias("inertia"),
        safe_divide(
            F.sum(F.col("mean_distance") * F.col("learner_count")),
            F.sum("learner_count"),
        ).alias("mean_distance"),
        F.max("max_distance").alias("max_distance"),
    )
    return per_cluster.unionByName(total, allowMissingColumns=True)


def cluster_silhouette(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Compute the Euclidean silhouette score of each stored cluster, plus an overall row with a null cluster id."""
    population = Population(Tables(spark, data_dir))
    return cluster_silhouettes(population.scaler.transform(population.members), seed)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate learner count and spend for each transition from a stored cluster to the nearest current cluster."""
    population = Population(Tables(spark, data_dir))
    source_cluster_size = F.sum("learner_count").over(
        Window.partitionBy("stored_cluster_id")
    )
    transitions = (
        population.relabelled()
        .groupBy("stored_cluster_id", "cluster_id")
        .agg(
            F.count("*").alias("learner_count"),
            F.sum("total_spend").alias("total_spend"),
        )
        .withColumn("from_share", F.col("learner_count") / source_cluster_size)
    )
    transitions = with_segment_name(
        transitions, population.profiles, "stored_cluster_id", "from_segment"
    )
    transitions = with_segment_name(
        transitions, population.profiles, "cluster_id", "to_segment"
    )
    return transitions.select(
        "stored_cluster_id",
        "cluster_id",
        "from_segment",
        "to_segment",
        "learner_count",
        "from_share",
        "total_spend",
    )


def segment_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each cluster's population by quarter, labelling every quarter with the current model."""
    tables = Tables(spark, data_dir)
    model, snapshots = side_by_side(
        spark,
        lambda: Population(tables).model,
        lambda: materialize(
            timelines.quarterly_features(
                tables.learners, tables.courses, tables.arrivals
            )
        ),
    )
    return timelines.population_drift(model.label(snapshots))
