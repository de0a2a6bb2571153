"""Mini-batch K-Means (Sculley, 2010) with exponential decay and feature scaling that adapts with the centroids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.errors import InvalidDataError
from segmentry.operators.clustering import kmeans
from segmentry.operators.clustering.codes import CategoryEncoder
from segmentry.operators.clustering.model import SegmentModel
from segmentry.operators.clustering.scaling import (
    MODEL_FEATURES,
    FeatureScaler,
    assemble_unscaled_vectors,
)
from segmentry.operators.common.sizing import cached, collect_bounded, create_local_df
from segmentry.operators.features import NO_PREFERENCE

_HISTORY_SCHEMA = (
    "step bigint, period bigint, weights array<double>, centres array<array<double>>, means array<double>, "
    "variances array<double>"
)
# A variance below this fraction of the squared mean is treated as rounding error in a constant feature.
_VARIANCE_EPSILON = 1e-18


def build_category_encoder(learners: DataFrame, courses: DataFrame) -> CategoryEncoder:
    """Build an encoder covering every categorical value these learners could have, now or in later periods."""
    preferences = courses.selectExpr(
        "course_category AS preferred_category", "course_level AS preferred_level"
    )
    possible_values = learners.select("gender").unionByName(
        preferences, allowMissingColumns=True
    )
    return CategoryEncoder.of(
        possible_values.fillna(NO_PREFERENCE, preferences.columns)
    )


@dataclass(frozen=True)
class OnlineKMeansState:
    """Model state after one step. Centroids are stored in original units, so scaling changes do not move them.

    ``weights`` holds the decayed learner count of each centroid. ``means`` and ``variances`` are feature statistics
    with the same decay, and define the scaling.
    """

    step: int
    period: int
    weights: np.ndarray
    centres: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def latest(cls, history: DataFrame) -> OnlineKMeansState | None:
        """Return the latest state in a table from :func:`build_history_table`, or None if it is empty."""
        row = history.orderBy(F.desc("step")).first()
        return row and cls(
            row.step,
            row.period,
            *map(np.array, (row.weights, row.centres, row.means, row.variances)),
        )

    @property
    def deviations(self) -> np.ndarray:
        """The standard deviation of each feature; exactly 0 for constant features."""
        return np.sqrt(self.variances) * (
            self.variances > _VARIANCE_EPSILON * np.square(self.means)
        )

    @property
    def factors(self) -> np.ndarray:
        """The current scale factor for each mean-centred feature."""
        return np.divide(
            1, self.deviations, out=np.zeros(len(self.means)), where=self.deviations > 0
        )

    @property
    def scaled_centres(self) -> np.ndarray:
        """The centroids under the current scaling."""
        return (self.centres - self.means) * self.factors

    def model(self, encoder: CategoryEncoder) -> SegmentModel:
        """Build a segment model from this state's scaling and centroids."""
        scaler = FeatureScaler(encoder, self.means.tolist(), self.deviations.tolist())
        return SegmentModel(scaler, dict(enumerate(self.scaled_centres.tolist())))


def run_online_kmeans(
    state: OnlineKMeansState | None,
    features: DataFrame,
    encoder: CategoryEncoder,
    k: int,
    decay_factor: float,
) -> list[OnlineKMeansState]:
    """Return the state after each ``period`` of ``features``, in order, once ``k`` clusters can be formed.

    ``decay_factor`` applies per elapsed period, not per call, so the result depends little on how rows are batched.
    """
    components = [F.col("vector")[axis] for axis in range(len(MODEL_FEATURES))]
    moments = [F.array(*map(agg_func, components)) for agg_func in (F.avg, F.var_pop)]
    states = []
    points = (
        assemble_unscaled_vectors(features, encoder)
        .select("period", "user_id", "vector")
        .dropna()
    )
    # Sort so that the period filter can skip cached blocks using their min/max statistics.
    with cached(points.sortWithinPartitions("period")) as points:
        period_stats = collect_bounded(
            points.groupBy("period").agg(F.count("*"), *moments), "periods"
        )
        for period, count, means, variances in sorted(period_stats):
            batch = points.filter(F.col("period") == period)
            batch_stats = OnlineKMeansState(
                0, period, *map(np.array, ([count], [means], means, variances))
            )
            state = (
                _update_state(state, batch_stats, batch, decay_factor)
                if state
                else _initialise_state(batch_stats, batch, k)
            )
            states += [state] if state else []
    return states


def build_history_table(
    spark: SparkSession, states: Sequence[OnlineKMeansState]
) -> DataFrame:
    """Return a DataFrame with one row per state."""
    rows = [
        [np.asarray(value).tolist() for value in astuple(state)] for state in states
    ]
    return create_local_df(spark, rows, _HISTORY_SCHEMA)


def _initialise_state(
    batch_stats: OnlineKMeansState, batch: DataFrame, k: int
) -> OnlineKMeansState | None:
    scaled = [
        (F.col("vector")[axis] - batch_stats.means[axis]) * factor
        for axis, factor in enumerate(batch_stats.factors)
    ]
    try:
        fitted = kmeans.fit_kmeans(batch.withColumn("vector", F.array(*scaled)), [k])[k]
    except InvalidDataError:
        return None
    return replace(
        batch_stats,
        weights=fitted.sizes,
        centres=batch_stats.means + fitted.means * batch_stats.deviations,
    )


def _update_state(
    state: OnlineKMeansState,
    batch_stats: OnlineKMeansState,
    batch: DataFrame,
    decay_factor: float,
) -> OnlineKMeansState:
    """Merge the batch statistics into the scaling, then move each centroid towards the mean of its assigned points."""
    decayed_weights = state.weights * decay_factor ** max(
        batch_stats.period - state.period, 0
    )
    alpha = batch_stats.weights.sum() / (
        batch_stats.weights.sum() + decayed_weights.sum()
    )
    mean_delta = batch_stats.means - state.means
    variances = (
        (1 - alpha) * state.variances
        + alpha * batch_stats.variances
        + alpha * (1 - alpha) * np.square(mean_delta)
    )
    state = replace(state, means=state.means + alpha * mean_delta, variances=variances)

    means, factors = state.means, state.factors
    (cluster_stats,) = kmeans.measure(
        batch, [state.scaled_centres], lambda vectors: (vectors - means) * factors
    )
    weights = decayed_weights + cluster_stats.sizes
    learning_rates = np.divide(
        cluster_stats.sizes, weights, out=np.zeros_like(weights), where=weights > 0
    )
    centroids = (
        state.centres
        + learning_rates[:, None]
        * (cluster_stats.means - cluster_stats.centres)
        * state.deviations
    )
    return OnlineKMeansState(
        state.step + 1,
        max(state.period, batch_stats.period),
        weights,
        centroids,
        means,
        variances,
    )
