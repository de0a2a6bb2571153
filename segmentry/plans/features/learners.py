"""Jobs that build the feature table for registered learners and encode and scale it for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import timelines
from segmentry.operators.clustering.codes import build_code_table
from segmentry.operators.clustering.scaling import MODEL_FEATURES, filter_modellable
from segmentry.plans.population import current_features, scaled_points
from segmentry.sources.files import write_parquet
from segmentry.sources.folders import job_folder
from segmentry.sources.tables import Tables


def learner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement, preference and spending features per learner, with defaults for those without purchases."""
    return current_features(Tables(spark, data_dir))


def categorical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label encoding the model uses for gender, preferred category and preferred level."""
    return build_code_table(
        filter_modellable(current_features(Tables(spark, data_dir)))
    )


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modelled learner's twelve features as unscaled numbers, for models that do their own scaling."""
    points, scaler = scaled_points(Tables(spark, data_dir))
    return scaler.encode(points)


def scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each modelled learner's twelve features as z-scores, so that no feature dominates the distance metric.

    The means and standard deviations are written to ``scaler.parquet`` for reuse.
    """
    points, scaler = scaled_points(Tables(spark, data_dir))
    write_parquet(
        scaler.statistics(spark),
        job_folder(spark, output_dir, "scaling"),
        "scaler.parquet",
    )
    z_columns = (
        F.col("vector")[index].alias(f"z_{name}")
        for index, name in enumerate(MODEL_FEATURES)
    )
    return points.select("user_id", *z_columns)


def quarterly_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: str | None = None,
) -> DataFrame:
    """Backfill point-in-time features for each quarter end, based on arrival time.

    ``snapshots.parquet`` has one partition per quarter. If ``snapshot_date`` is set, only that partition is
    overwritten. Returns the full table.
    """
    tables = Tables(spark, data_dir)
    folder = job_folder(spark, output_dir, "snapshots")
    snapshots = timelines.quarterly_features(
        tables.learners, tables.courses, tables.arrivals
    ).drop("age", "gender")
    if snapshot_date:
        snapshots = snapshots.filter(F.col("snapshot_date") == snapshot_date)
    return write_parquet(
        snapshots,
        folder,
        "snapshots.parquet",
        partition_by="snapshot_date",
        keep_other_partitions=True,
    )
