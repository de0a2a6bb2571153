"""Feature scaling: convert learner features into the standardised 12-dimensional vectors used for clustering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.clustering.codes import (
    CATEGORICAL_FEATURES,
    CODE_COLUMNS,
    CategoryEncoder,
)
from segmentry.operators.common.sizing import create_local_df
from segmentry.operators.features import NUMERIC_FEATURES

MODEL_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
# SQL expressions for the twelve unscaled inputs. They require the category code columns to be attached.
_INPUT_EXPRESSIONS = tuple(
    f"double({CODE_COLUMNS.get(name, name)})" for name in MODEL_FEATURES
)


def filter_modellable(features: DataFrame) -> DataFrame:
    """Drop learners with a null age, which has no default and is required for modelling."""
    return features.filter(F.col("age").isNotNull())


def assemble_unscaled_vectors(
    features: DataFrame, encoder: CategoryEncoder
) -> DataFrame:
    """Add ``vector`` like :meth:`FeatureScaler.transform`, but without scaling the inputs."""
    return _with_vector(features, encoder, ", ".join(_INPUT_EXPRESSIONS))


def _with_vector(
    features: DataFrame, encoder: CategoryEncoder, elements_sql: str
) -> DataFrame:
    vector = F.expr(
        f"if({' + '.join(CODE_COLUMNS.values())} IS NULL, NULL, array({elements_sql}))"
    )
    return (
        encoder.attach(filter_modellable(features))
        .withColumn("vector", vector)
        .drop(*CODE_COLUMNS.values())
    )


@dataclass(frozen=True)
class FeatureScaler:
    """A standard scaler holding the category encoder and each input's mean and population standard deviation."""

    codes: CategoryEncoder
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(
        cls, features: DataFrame, encoder: CategoryEncoder | None = None
    ) -> FeatureScaler:
        """Fit on learners with a non-null age: one pass for the encoder, unless given, and one for the moments."""
        encoder = encoder or CategoryEncoder.of(filter_modellable(features))
        # Floating-point error gives a constant column a tiny standard deviation, so compare min and max to detect one.
        means_sql = ", ".join(f"zeroifnull(avg({expr}))" for expr in _INPUT_EXPRESSIONS)
        stddevs_sql = ", ".join(
            f"if(min({expr}) < max({expr}), stddev_pop({expr}), 0D)"
            for expr in _INPUT_EXPRESSIONS
        )
        moments = encoder.attach(filter_modellable(features)).selectExpr(
            f"array({means_sql})", f"array({stddevs_sql})"
        )
        return cls(encoder, *moments.first())

    def transform(self, features: DataFrame) -> DataFrame:
        """Add the scaled ``vector`` for learners with a non-null age. It is null if any category has no code."""
        scaled_sql = ", ".join(
            f"({expr} - {float(mean)!r}D) / {float(stddev)!r}D" if stddev else "0D"
            for expr, mean, stddev in zip(
                _INPUT_EXPRESSIONS, self.means, self.deviations, strict=True
            )
        )
        return _with_vector(features, self.codes, scaled_sql)

    def encode(self, features: DataFrame) -> DataFrame:
        """Return the twelve unscaled inputs for learners with a non-null age, with categories label-encoded."""
        return (
            self.codes.attach(filter_modellable(features))
            .selectExpr("user_id", *_INPUT_EXPRESSIONS)
            .toDF("user_id", *MODEL_FEATURES)
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return each input's mean and standard deviation as a DataFrame."""
        rows = zip(MODEL_FEATURES, self.means, self.deviations, strict=True)
        return create_local_df(
            spark, rows, "feature_name string, mean_value double, deviation double"
        )

    def unscale(self, vector: list[float]) -> list[float]:
        """Convert a scaled vector back to the original feature units."""
        return [
            z * stddev + mean
            for z, mean, stddev in zip(vector, self.means, self.deviations, strict=True)
        ]
