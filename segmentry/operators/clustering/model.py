"""The fitted segmentation model: everything needed to label learners without refitting."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.vectors import Centroids, coordinates, nearest_centroid
from segmentry.operators.clustering.scaling import MODEL_FEATURES, FeatureScaler
from segmentry.operators.common.sizing import collect_bounded, create_local_df


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``cluster_id`` of and ``distance`` to each ``vector``'s nearest centroid, or nulls if there is none."""
    coordinate_columns = coordinates(
        "vector", max(map(len, centroids.values()), default=0)
    )
    label_columns = dict(
        zip(
            ("cluster_id", "distance"),
            nearest_centroid("vector", centroids),
            strict=True,
        )
    )
    return (
        points.withColumns(coordinate_columns)
        .withColumns(label_columns)
        .drop(*coordinate_columns)
    )


def cluster_means(points: DataFrame) -> Centroids:
    """Return the mean ``vector`` of each ``cluster_id``."""
    mean = F.expr(
        "array({})".format(
            ", ".join(f"avg(vector[{axis}])" for axis in range(len(MODEL_FEATURES)))
        )
    )
    return dict(
        sorted(collect_bounded(points.groupBy("cluster_id").agg(mean), "clusters"))
    )


@dataclass(frozen=True)
class SegmentModel:
    """Feature encoding and scaling, the centroids in scaled space, and optional segment names."""

    scaler: FeatureScaler
    centres: Centroids
    names: dict[int, str] = field(default_factory=dict)

    @classmethod
    def from_labels(
        cls, scaler: FeatureScaler, labelled_features: DataFrame
    ) -> SegmentModel:
        """Build a model whose centroids are the mean scaled vectors of each ``cluster_id``."""
        return cls(scaler, cluster_means(scaler.transform(labelled_features)))

    def named(self, profiles: DataFrame) -> SegmentModel:
        """Return a copy of this model with the segment names from ``profiles``."""
        return replace(
            self,
            names=dict(
                collect_bounded(
                    profiles.select("cluster_id", "segment_name"), "segments"
                )
            ),
        )

    def label(self, features: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``distance`` to learners with a known age. Both are null for unseen categories."""
        return assign_clusters(self.scaler.transform(features), self.centres)

    def name_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per named cluster."""
        return create_local_df(
            spark, self.names.items(), "cluster_id bigint, segment_name string"
        )

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster and feature, with the centroid coordinate in scaled and original units."""
        rows = [
            (cluster_id, *coordinate)
            for cluster_id, centroid in self.centres.items()
            for coordinate in zip(
                MODEL_FEATURES, centroid, self.scaler.unscale(centroid), strict=True
            )
        ]
        schema = "cluster_id bigint, feature_name string, centre_scaled double, centre_original double"
        return create_local_df(spark, rows, schema)
