"""Serve dashboard pages from precomputed results between training runs."""

from __future__ import annotations

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators import explorer, purchases, search
from segmentry.operators.clustering import naming
from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.sizing import materialize
from segmentry.operators.recommending import serving, single_learner
from segmentry.operators.recommending.hybrid import Recommender
from segmentry.operators.recommending.scoring import DEFAULT_TOP_N
from segmentry.plans.concurrency import side_by_side
from segmentry.plans.population import Population
from segmentry.plans.recommendations.lists import (
    build_current_recommender,
    report_unknown_users,
)
from segmentry.sources import folders
from segmentry.sources.files import write_parquet
from segmentry.sources.publishing import Published, publishing
from segmentry.sources.segments import publish_segments, read_segments
from segmentry.sources.tables import Tables

log = logging.getLogger(__name__)

_LOOKUP_COLUMNS = (
    *("user_id", "user_name", "age", "gender", "email", "segment_name"),
    *("total_courses", "total_spend", "avg_rating", "diversity_score", "history_rows"),
)


def serve_stored_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_before: str = "2025-12-01",
) -> DataFrame:
    """Publish the segment table from purchases received before a cutoff date, then serve explorer lookups from it."""
    tables = Tables(spark, data_dir)
    job_dir = folders.job_folder(spark, output_dir, "serving")
    population = Population(
        tables.replacing(
            enrollments=purchases.received_before(tables.arrivals, published_before)
        )
    )
    publish_segments(
        naming.build_segment_table(population.members, population.profiles), job_dir
    )
    return explorer_lookups(spark, data_dir, job_dir, job_dir)


def explorer_lookups(
    spark: SparkSession, data_dir: str, segments_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve every saved search and logged profile request from the segment table in ``segments_dir``.

    Features and names come from the stored table; only ``email`` and ``history_rows`` reflect current data. Each
    segment's size and mean spend per purchase are written to ``segment_overview.parquet``.
    """
    tables = Tables(spark, data_dir)
    segments = read_segments(spark, segments_dir)
    overview = naming.segment_overview(segments)
    write_parquet(
        overview,
        folders.job_folder(spark, output_dir, "serving"),
        "segment_overview.parquet",
    )

    cards = materialize(
        segments.join(tables.learners.select("user_id", "email"), "user_id", "left")
        .join(
            tables.enrollments.groupBy("user_id").agg(
                F.count("*").alias("history_rows")
            ),
            "user_id",
            "left",
        )
        .fillna({"history_rows": 0})
        .select(*_LOOKUP_COLUMNS)
    )
    search_results = search.run_searches(tables.searches, cards)
    requested_cards = lookup_join(
        explorer.page_requests(tables.requests, explorer.EXPLORER_PAGE),
        cards,
        ["user_id"],
    )
    return search_results.selectExpr(
        "'search' AS lookup_kind", "search_id AS lookup_id", *_LOOKUP_COLUMNS
    ).union(requested_cards.selectExpr("'request'", "request_id", *_LOOKUP_COLUMNS))


def recommendation_page(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the recommender's inputs to a serving store, then serve the recommendation page from it.

    ``tastes`` holds each clustered learner's courses and preferred category, and ``shelves`` holds each cluster's
    candidate courses with their popularity. Both are published in a single commit. They are small compared with the
    purchase log, which no downstream step reads.
    """
    recommender = build_current_recommender(Tables(spark, data_dir))
    job_dir = folders.job_folder(spark, output_dir, "serving")
    task_count = recommender.task_count
    with publishing(spark, job_dir) as run_dir:
        side_by_side(
            spark,
            lambda: write_parquet(
                recommender.learners,
                run_dir,
                "tastes",
                lookup_by=["user_id"],
                sort_tasks=task_count,
            ),
            lambda: write_parquet(recommender.shelves.rows, run_dir, "shelves"),
        )
    return requested_pages(spark, data_dir, job_dir, job_dir)


def requested_pages(
    spark: SparkSession, data_dir: str, store_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the recommendations, three summary metrics and CSV download for each logged request.

    ``store_dir`` is the store published by ``recommendation_page``. Requests that match no clustered learner get an
    empty list and are written to ``unknown_users.csv``.
    """
    requests = explorer.page_requests(
        Tables(spark, data_dir).requests, explorer.RECOMMENDATIONS_PAGE
    )
    responses = materialize(
        serving.answer_requests(Recommender(*_read_store(spark, store_dir)), requests)
    )
    with publishing(spark, folders.job_folder(spark, output_dir, "serving")) as run_dir:
        report_unknown_users(responses, run_dir)
    return responses.select("request_id", "user_id", *serving.page_columns())


def learner_page(
    spark: SparkSession,
    data_dir: str,
    user_id: str,
    top_n: int = DEFAULT_TOP_N,
    download_dir: str | None = None,
) -> DataFrame:
    """Return one learner's recommendations and three summary metrics.

    ``data_dir`` is the store published by ``recommendation_page``. Only the learner's ``tastes`` row and their
    cluster's candidate courses are read. If ``download_dir`` is set, a non-empty list is also written there, to a
    file named after the learner.
    """
    recommendations = single_learner.recommend_from_candidates(
        *_read_store(spark, data_dir), user_id, top_n
    )
    entries = recommendations.agg(serving.collect_ranked_entries()).withColumn(
        "user_id", F.lit(user_id)
    )
    page = materialize(entries.select("user_id", *serving.page_columns()))
    file_name, csv_text = page.select("download_name", "download_csv").first()
    if not file_name:
        log.warning("There is nothing to recommend to %r.", user_id)
    elif download_dir:
        # Percent-encode unsafe characters to prevent path traversal and collisions with another learner's file.
        safe_name = "".join(
            quote(c, safe="") if c in "/\\:%" or not c.isprintable() else c
            for c in file_name
        )
        folders.write_text(spark, f"{download_dir}/{safe_name}", csv_text)
    return page


def _read_store(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame]:
    store = Published(spark, store_dir)
    hint = "Run the recommendation_page job first."
    return spark.read.parquet(store.require("tastes", hint)), spark.read.parquet(
        store.require("shelves", hint)
    )
