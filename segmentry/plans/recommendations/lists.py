"""Jobs that generate recommendation lists."""

from __future__ import annotations

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import purchases
from segmentry.operators.common.sizing import materialize
from segmentry.operators.explorer import RECOMMENDATIONS_PAGE, page_requests
from segmentry.operators.recommending import single_learner
from segmentry.operators.recommending.evaluation import list_changes
from segmentry.operators.recommending.hybrid import HybridRecommender
from segmentry.operators.recommending.scoring import DEFAULT_TOP_N, LIST_COLUMNS
from segmentry.operators.recommending.serving import answer_requests
from segmentry.plans.concurrency import side_by_side
from segmentry.plans.population import Population
from segmentry.sources.files import write_csv
from segmentry.sources.folders import job_folder
from segmentry.sources.publishing import publishing
from segmentry.sources.stored import StoredTable
from segmentry.sources.tables import Tables

log = logging.getLogger(__name__)


def build_current_recommender(tables: Tables) -> HybridRecommender:
    """Build a recommender from the full purchase log and the stored cluster labels."""
    return HybridRecommender(tables.courses, tables.enrollments, tables.clusters)


def write_lists(
    recommendations: DataFrame, folder: str, file_name: str = "recommendations.csv"
) -> DataFrame:
    """Materialize the recommendations, write them as CSV, log the row count and return them."""
    recommendations = materialize(recommendations)
    log.info(
        "Wrote %d recommendation rows to %s.",
        write_csv(recommendations, folder, file_name),
        folder,
    )
    return recommendations


def report_unknown_users(responses: DataFrame, folder: str) -> None:
    """Write the requests that do not match a clustered learner to ``unknown_users.csv``."""
    unknown_users = responses.filter("outcome = 'unknown_user'").select(
        "request_id", "user_id"
    )
    log.info(
        "%d requests name an unknown user.",
        write_csv(unknown_users, folder, "unknown_users.csv"),
    )


def recommend_all_learners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """The best unseen courses for every clustered learner, also published as ``recommendations.csv``.

    A course scores by its popularity in the learner's cluster, its rating and whether it is in their preferred
    category. Learners who bought nothing are served too.
    """
    recommendations = (
        build_current_recommender(Tables(spark, data_dir))
        .recommend(top_n)
        .select(*LIST_COLUMNS)
    )
    with publishing(spark, job_folder(spark, output_dir, "recommendations")) as run_dir:
        return write_lists(recommendations, run_dir)


def recommend_for_learner(
    spark: SparkSession,
    data_dir: str,
    user_id: str,
    output_dir: str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Compute one learner's recommendations directly from the purchase log. The result is empty for an unknown learner.

    It is also written to ``learner_lists/`` under the learner's id. ``learner_page`` serves it without reading the log.
    """
    tables = Tables(spark, data_dir)
    if single_learner.filter_by_user(tables.clusters, user_id).isEmpty():
        log.warning(
            "Learner %r has no cluster, so there is nothing to recommend.", user_id
        )
    recommendations = single_learner.recommend(
        tables.courses, tables.enrollments, tables.clusters, user_id, top_n
    )
    file_name = f"learner_lists/recommendations_{quote(user_id, safe='')}.csv"
    return write_lists(
        recommendations, job_folder(spark, output_dir, "recommendations"), file_name
    )


def recommend_on_request(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a list of the requested length for every logged recommendation request.

    Publishes ``requested_lists.csv``, and ``unknown_users.csv`` for requests that do not match a clustered learner.
    """
    tables = Tables(spark, data_dir)
    folder = job_folder(spark, output_dir, "requests")
    requests = page_requests(tables.requests, RECOMMENDATIONS_PAGE)
    responses = materialize(
        answer_requests(build_current_recommender(tables), requests)
    )
    recommendations = responses.select("request_id", "user_id", F.inline("entries"))
    with publishing(spark, folder) as run_dir:
        side_by_side(
            spark,
            lambda: report_unknown_users(responses, run_dir),
            lambda: write_csv(recommendations, run_dir, "requested_lists.csv"),
        )
    return recommendations


def new_learner_recommendations(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Assign learners who joined after the last training run to their nearest cluster, then recommend courses."""
    tables = Tables(spark, data_dir)
    unlabelled = Population(tables).relabelled().filter(F.isnull("stored_cluster_id"))
    new_learners = materialize(unlabelled.select("user_id", "cluster_id"))
    recommender = HybridRecommender(
        tables.courses, tables.enrollments, tables.clusters, new_learners
    )
    recommendations = recommender.recommend(
        top_n, learners=recommender.learners.filter("NOT is_peer")
    )
    return recommendations.select(
        "user_id", "list_rank", "cluster_id", "course_id", "peer_popularity", "score"
    )


def recommendation_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_lists_before: str = "2025-12-01",
) -> DataFrame:
    """Refresh the stored lists from the full purchase log and return the added, dropped and re-ranked entries.

    An empty store is initialized from the rows received before ``first_lists_before``. Peer purchases affect nearly
    every score, so the whole table is replaced atomically and readers never see a partially updated list.
    """
    tables = Tables(spark, data_dir)
    list_table = StoredTable(spark, f"{job_folder(spark, output_dir, 'refresh')}/lists")
    if list_table.version is None:
        initial_enrollments = purchases.received_before(
            tables.arrivals, first_lists_before
        )
        initial_recommender = HybridRecommender(
            tables.courses, initial_enrollments, tables.clusters
        )
        list_table.replace(initial_recommender.recommend().select(*LIST_COLUMNS))
    old_lists = list_table.read()
    list_table.replace(
        build_current_recommender(tables).recommend().select(*LIST_COLUMNS)
    )
    return list_changes(old_lists, list_table.read())
