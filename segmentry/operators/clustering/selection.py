"""Model selection: choose the number of segments (K) by silhouette score."""

from __future__ import annotations

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from segmentry.errors import InvalidOptionError
from segmentry.operators.clustering import kmeans
from segmentry.operators.clustering.silhouette import model_silhouettes
from segmentry.operators.common.sizing import cached, create_local_df

CANDIDATE_K_VALUES = range(2, 10)
# Two segments are too coarse to be informative, and more than six are too many to act on.
ELIGIBLE_K_VALUES = range(3, 7)


def select_k(
    silhouettes: Mapping[int, float], eligible_ks: Container[int] = ELIGIBLE_K_VALUES
) -> int:
    """Return the eligible K with the highest silhouette, the smallest on a tie. Consider all if none is eligible."""
    candidates = [k for k in silhouettes if k in eligible_ks] or silhouettes
    return min(candidates, key=lambda k: (-silhouettes[k], k))


@dataclass(frozen=True)
class KSweepResult:
    """The best clustering and its silhouette score for every K evaluated."""

    clusterings: dict[int, kmeans.Clustering]
    silhouettes: dict[int, float]
    selected_k: int

    @property
    def selected(self) -> kmeans.Clustering:
        """The clustering with the selected K."""
        return self.clusterings[self.selected_k]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the elbow table, with one row per K."""
        rows = [
            (k, model.inertia, self.silhouettes[k], k == self.selected_k)
            for k, model in self.clusterings.items()
        ]
        return create_local_df(
            spark, rows, "k int, inertia double, silhouette double, is_selected boolean"
        )


def sweep_k(
    points: DataFrame,
    ks: Sequence[int] = CANDIDATE_K_VALUES,
    eligible_ks: Container[int] = ELIGIBLE_K_VALUES,
    settings: kmeans.KMeansSettings = kmeans.DEFAULT_SETTINGS,
) -> KSweepResult:
    """Fit and score a model for every K. The result includes the selected model, so it needs no refitting."""
    if min(ks) < 2:
        raise InvalidOptionError("K must be at least 2.")
    # With as many clusters as distinct vectors the silhouette is trivially perfect, so that K would always be best.
    min_distinct = max(ks) + 1 if len(ks) > 1 else max(ks)
    with cached(points.select("user_id", "vector")) as vectors:
        clusterings = kmeans.fit_kmeans(vectors, ks, settings, min_distinct)
        scores = model_silhouettes(
            vectors, [clusterings[k].centres for k in ks], settings.seed
        )
    silhouettes = dict(zip(ks, scores, strict=True))
    return KSweepResult(clusterings, silhouettes, select_k(silhouettes, eligible_ks))
