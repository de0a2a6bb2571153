"""End-to-end retraining pipeline, run after new files are uploaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.clustering import naming
from segmentry.operators.common.sizing import materialize
from segmentry.operators.recommending.hybrid import HybridRecommender
from segmentry.operators.recommending.scoring import LIST_COLUMNS
from segmentry.operators.recommending.serving import collect_ranked_entries
from segmentry.plans.concurrency import side_by_side
from segmentry.plans.files.merges import merge_all_uploads
from segmentry.plans.population import Population
from segmentry.plans.recommendations.lists import write_lists
from segmentry.plans.segments.training import report_learners_without_age, warm_start
from segmentry.sources.folders import job_folder
from segmentry.sources.models import ModelStore
from segmentry.sources.publishing import publishing
from segmentry.sources.segments import write_segments
from segmentry.sources.tables import Tables


def retrain_from_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all uploads, warm-start training from the current clusters, and publish new segments and recommendations.

    Cluster ids stay stable, and the new labels fully replace the old ones. In addition to the merged tables and the
    reports on invalid files and lines, the job atomically publishes ``segments.csv``, ``model``,
    ``learners_without_age.csv`` and ``recommendations.csv``. Each run reads the current state of the tables, so an
    interrupted run can simply be retried.

    Returns one row per learner used in training, with their main features, old and new cluster, and recommendations.
    """
    job_dir = job_folder(spark, output_dir, "retraining")
    tables = merge_all_uploads(Tables(spark, data_dir), job_dir)
    population = Population(tables)
    model, members, _ = warm_start(population)
    members = materialize(members.drop("vector"))
    profiles = naming.profile_segments(members)

    def write_recommendations(run_dir: str) -> DataFrame:
        recommender = HybridRecommender(
            tables.courses, tables.enrollments, members.select("user_id", "cluster_id")
        )
        return write_lists(recommender.recommend().select(*LIST_COLUMNS), run_dir)

    with publishing(spark, job_dir) as run_dir:
        recommendations, *_ = side_by_side(
            spark,
            partial(write_recommendations, run_dir),
            partial(
                write_segments, naming.build_segment_table(members, profiles), run_dir
            ),
            partial(ModelStore(spark, f"{run_dir}/model").save, model.named(profiles)),
            partial(report_learners_without_age, population.features, run_dir),
        )
    enriched = members.join(
        recommendations.groupBy("user_id").agg(collect_ranked_entries()),
        "user_id",
        "left",
    )
    return naming.with_segment_name(enriched, profiles).select(
        *(
            "user_id",
            "total_courses",
            "total_spend",
            "avg_rating",
            "preferred_category",
        ),
        *("stored_cluster_id", "cluster_id", "segment_name"),
        F.coalesce("entries.course_id", F.array()).alias("course_ids"),
        F.coalesce("entries.score", F.array()).alias("scores"),
    )
