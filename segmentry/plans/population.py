"""Shared job steps that derive features, feature vectors and current segments from the input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.clustering.model import SegmentModel
from segmentry.operators.clustering.naming import profile_segments, with_segment_name
from segmentry.operators.clustering.scaling import FeatureScaler
from segmentry.operators.common.sizing import materialize
from segmentry.operators.explorer import profile_cards
from segmentry.operators.features import learner_features
from segmentry.sources.schemas import LEARNER_CLUSTERS
from segmentry.sources.segments import read_segments
from segmentry.sources.tables import Tables


def current_features(tables: Tables) -> DataFrame:
    """Compute features for every registered learner from the full purchase log."""
    return learner_features(tables.learners, tables.courses, tables.enrollments)


def load_stored_segments(tables: Tables, segments_dir: str | None) -> DataFrame | None:
    """Read the segment table from ``segments_dir``, or from the data folder if that table supplies the labels."""
    if segments_dir or not tables.holds_parquet(LEARNER_CLUSTERS):
        return read_segments(tables.spark, segments_dir or tables.data_dir)
    return None


def scaled_points(tables: Tables) -> tuple[DataFrame, FeatureScaler]:
    """Return the materialized features and scaled ``vector`` of learners with a known age, and the fitted scaler."""
    features = materialize(current_features(tables).drop("user_name"))
    scaler = FeatureScaler.fit(features)
    return scaler.transform(features), scaler


def segment_profiles(tables: Tables) -> DataFrame:
    """Return each stored cluster's name, size and mean features, for jobs that do not otherwise need the features."""
    return profile_segments(tables.clusters.join(current_features(tables), "user_id"))


def current_cards(tables: Tables) -> DataFrame:
    """Build a profile card for every clustered account from the full purchase log."""
    labels = tables.clusters
    population = Population(tables)
    segments = with_segment_name(labels, population.profiles)
    return profile_cards(
        segments.join(population.members.drop("cluster_id"), "user_id", "left"),
        tables.learners,
    )


class Population:
    """Features of all registered learners, or the supplied ``features``, joined to the current cluster labels.

    The result is materialized so that the purchase log is scanned only once.
    """

    def __init__(self, tables: Tables, features: DataFrame | None = None) -> None:
        features = current_features(tables) if features is None else features
        self.features = materialize(features.join(tables.clusters, "user_id", "left"))

    @property
    def members(self) -> DataFrame:
        """The features of learners with a stored ``cluster_id``."""
        return self.features.filter(F.col("cluster_id").isNotNull())

    @cached_property
    def profiles(self) -> DataFrame:
        """Name, size and mean features of each stored cluster."""
        return profile_segments(self.members)

    @cached_property
    def scaler(self) -> FeatureScaler:
        """The scaler (category encodings, means and standard deviations) fitted on the current features."""
        return FeatureScaler.fit(self.features)

    @cached_property
    def model(self) -> SegmentModel:
        """The model derived from the stored labels, where each centroid is the mean of its cluster's members."""
        return SegmentModel.from_labels(self.scaler, self.members)

    def relabelled(self) -> DataFrame:
        """Return each modelled learner's ``stored_cluster_id``, nearest ``cluster_id`` and centroid ``distance``."""
        labelled = self.model.label(
            self.features.withColumnRenamed("cluster_id", "stored_cluster_id")
        )
        return labelled if self.model.centres else labelled.filter(F.lit(False))
