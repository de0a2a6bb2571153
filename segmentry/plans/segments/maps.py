"""Segment scatter plot data: learners projected onto the first two principal components of nine numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.clustering.naming import with_segment_name
from segmentry.operators.clustering.projection import Projection
from segmentry.operators.common.sampling import sample_per_group
from segmentry.operators.features import NUMERIC_FEATURES
from segmentry.plans.population import Population, scaled_points
from segmentry.sources.tables import Tables


def segment_map(population: Population) -> tuple[DataFrame, Projection]:
    """Return each modelled learner's segment name and PCA coordinates, along with the fitted projection."""
    points = population.scaler.transform(population.features)
    projection = Projection.fit(points, NUMERIC_FEATURES)
    projected = with_segment_name(projection.transform(points), population.profiles)
    return projected.select("user_id", "segment_name", "pc1", "pc2"), projection


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's coordinates on the segment scatter plot."""
    coordinates, _ = segment_map(Population(Tables(spark, data_dir)))
    return coordinates


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance and feature loadings of the two principal components."""
    points, _ = scaled_points(Tables(spark, data_dir))
    return Projection.fit(points, NUMERIC_FEATURES).table(spark)


def pca_scatter_sample(
    spark: SparkSession, data_dir: str, per_segment: int = 500, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample for the scatter plot, stratified by segment so that small segments stay visible.

    ``weight`` is the number of learners each sampled row represents.
    """
    sampled = sample_per_group(
        pca_projection(spark, data_dir), "segment_name", "user_id", per_segment, seed
    )
    weight = F.greatest(F.col("group_rows") / per_segment, F.lit(1.0))
    return sampled.select(
        "user_id", "segment_name", "pc1", "pc2", weight.alias("weight")
    )
