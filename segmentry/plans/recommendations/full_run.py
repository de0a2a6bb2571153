"""The periodic full run: retrain the segments, then rebuild all recommendations from the saved result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.recommending.hybrid import HybridRecommender
from segmentry.operators.recommending.scoring import DEFAULT_TOP_N
from segmentry.plans.recommendations.lists import write_lists
from segmentry.plans.segments.training import Training
from segmentry.sources import folders
from segmentry.sources.publishing import publishing
from segmentry.sources.segments import read_segments
from segmentry.sources.tables import Tables

log = logging.getLogger(__name__)


def train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Retrain the segments, then generate recommendations for every learner in the saved segment table.

    The segments, model and recommendations are published in one atomic commit. A run interrupted after training resumes
    from that point when restarted with the same ``output_dir``. After a completed run, the next one retrains.
    """
    tables = Tables(spark, data_dir)
    with publishing(
        spark,
        folders.job_folder(spark, output_dir, "full-run"),
        resume_after="training",
    ) as run_dir:
        if folders.is_write_complete(spark, f"{run_dir}/training"):
            log.info("Going on from the finished training of %s.", run_dir)
        else:
            Training.run(tables).save(run_dir)
            folders.mark_finished(spark, f"{run_dir}/training")

        segments = read_segments(spark, run_dir).select(
            "user_id", "cluster_id", "segment_name"
        )
        recommendations = HybridRecommender(
            tables.courses, tables.enrollments, segments
        ).recommend(top_n)
        columns = (
            "user_id",
            "list_rank",
            "cluster_id",
            "segment_name",
            "course_id",
            "peer_popularity",
            "score",
        )
        return write_lists(recommendations.select(*columns), run_dir)
