"""Batch serving of logged recommendation requests. Each learner's list is computed once for all their requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.csv_text import join_fields
from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.sizing import materialize
from segmentry.operators.recommending.hybrid import Recommender
from segmentry.operators.recommending.scoring import DEFAULT_TOP_N, LIST_COLUMNS

# Maps entry fields to their headers in the CSV download. These columns follow the user id.
_DOWNLOAD_HEADERS = {
    "course_id": "CourseID",
    "course_category": "CourseCategory",
    "course_type": "CourseType",
    "course_level": "CourseLevel",
    "course_rating": "CourseRating",
    "peer_popularity": "PeerPopularity",
    "score": "RecommendationScore",
}


def collect_ranked_entries() -> Column:
    """Aggregate the rows of a recommendation list into an ``entries`` array, ordered by rank."""
    entry = F.struct(*(name for name in LIST_COLUMNS if name != "user_id"))
    return F.sort_array(F.collect_list(entry)).alias("entries")


def page_columns() -> list[Column]:
    """Derive course ids, count, mean rating, top score and CSV download columns from ``user_id`` and ``entries``.

    The mean rating and top score ignore unrated courses. The download columns are null for an empty list.
    """
    ratings = F.array_compact("entries.course_rating")
    has_entries = F.size("entries") > 0
    header = F.lit(",".join(["UserID", *_DOWNLOAD_HEADERS.values()]))
    lines = F.transform(
        "entries",
        lambda entry: join_fields(
            [F.col("user_id"), *map(entry.getField, _DOWNLOAD_HEADERS)]
        ),
    )
    return [
        F.col("entries.course_id").alias("course_ids"),
        F.size("entries").cast("bigint").alias("recommendation_count"),
        F.try_divide(
            F.aggregate(ratings, F.lit(0.0), lambda acc, x: acc + x), F.size(ratings)
        ).alias("avg_rating"),
        F.array_max("entries.score").alias("top_score"),
        F.when(has_entries, F.format_string("recommendations_%s.csv", "user_id")).alias(
            "download_name"
        ),
        F.when(has_entries, F.concat_ws("\r\n", header, lines, F.lit(""))).alias(
            "download_csv"
        ),
    ]


def answer_requests(recommender: Recommender, requests: DataFrame) -> DataFrame:
    """Return one row per request, with its ``outcome`` and its recommendations in the ``entries`` array.

    The outcome is 'unknown_user' for a user without a cluster, 'empty' for an empty list and 'served' otherwise.
    """
    normalized_requests = requests.select(
        "request_id",
        "user_id",
        F.greatest(F.coalesce("top_n", F.lit(DEFAULT_TOP_N)), F.lit(0)).alias("top_n"),
    )
    max_top_n = normalized_requests.groupBy("user_id").agg(
        F.max("top_n").alias("longest")
    )
    target_learners = materialize(recommender.learners_with(max_top_n))
    recommendations = (
        recommender.recommend(F.col("longest"), learners=target_learners)
        .groupBy("user_id")
        .agg(collect_ranked_entries())
    )
    known_users = target_learners.select("user_id", "cluster_id").join(
        recommendations, "user_id", "left"
    )
    responses = lookup_join(
        normalized_requests, known_users, ["user_id"], "left"
    ).withColumn(
        "entries", F.slice(F.coalesce("entries", F.array()), F.lit(1), F.col("top_n"))
    )
    outcome = (
        F.when(F.col("cluster_id").isNull(), "unknown_user")
        .when(F.size("entries") == 0, "empty")
        .otherwise("served")
    )
    return responses.select(
        "request_id", "user_id", outcome.alias("outcome"), "entries"
    )
