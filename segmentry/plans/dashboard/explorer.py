"""Jobs for the explorer page: learner search, profile cards and purchase history.

Searches and cards are served from a published segment table if one exists, without reading the purchase log; see
:func:`load_stored_segments`. Otherwise features are first computed for the current cluster labels. If ``records_dir``
is set, a single learner's card or history is read from the records published there, without reading any input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import explorer, search
from segmentry.operators.clustering.naming import build_segment_table
from segmentry.operators.common.joins import lookup_join
from segmentry.plans.population import Population, current_cards, load_stored_segments
from segmentry.sources.records import PublishedRecords
from segmentry.sources.segments import read_segments
from segmentry.sources.tables import Tables


def learner_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved search (a regex on id, name or email) against the clustered learners."""
    tables = Tables(spark, data_dir)
    results = search.run_searches(tables.searches, tables.learners)
    return results.join(tables.clusters, "user_id").select(
        "search_id", "user_id", "user_name", "email", "cluster_id"
    )


def find_learners(
    spark: SparkSession,
    data_dir: str,
    search_by: str,
    text: str,
    literal: bool = False,
    segments_dir: str | None = None,
) -> DataFrame:
    """Search by 'UserID', 'Name' or 'Email' and return the matching segment table rows with their email."""
    tables = Tables(spark, data_dir)
    is_match = search.matches(search_by, text, literal=literal)
    segments = load_stored_segments(tables, segments_dir)
    if segments is None:
        population = Population(tables)
        segments = build_segment_table(population.members, population.profiles)
    return segments.join(
        tables.learners.select("user_id", "email"), "user_id", "left"
    ).filter(is_match)


def learner_profile_cards(
    spark: SparkSession, data_dir: str, segments_dir: str | None = None
) -> DataFrame:
    """Return the profile card (segment and behaviour metrics) for each logged request for a clustered learner."""
    tables = Tables(spark, data_dir)
    requests = explorer.page_requests(tables.requests, explorer.EXPLORER_PAGE)
    cards = _load_profile_cards(tables, segments_dir)
    requested_cards = cards.join(
        requests.select("user_id").distinct(), "user_id", "left_semi"
    )
    return lookup_join(requests, requested_cards, ["user_id"]).select(
        "request_id", *cards.columns
    )


def learner_segment(spark: SparkSession, data_dir: str, user_id: str) -> DataFrame:
    """Look up a learner's cluster and segment name in the segment table published in ``data_dir``."""
    return explorer.filter_by_user(read_segments(spark, data_dir), user_id).select(
        "user_id", "cluster_id", "segment_name"
    )


def learner_profile(
    spark: SparkSession,
    data_dir: str,
    user_id: str,
    segments_dir: str | None = None,
    records_dir: str | None = None,
) -> DataFrame:
    """Return a learner's profile card, or no rows if the learner has no cluster."""
    if records_dir:
        return explorer.extract_profile_cards(
            PublishedRecords(spark, records_dir).pages_of(user_id)
        )
    return explorer.filter_by_user(
        _load_profile_cards(Tables(spark, data_dir), segments_dir), user_id
    )


def enrollment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full purchase history, newest first, for each logged request for a clustered learner."""
    tables = Tables(spark, data_dir)
    requests = explorer.page_requests(tables.requests, explorer.EXPLORER_PAGE)
    return explorer.requested_histories(
        requests, tables.enrollments, tables.courses, tables.clusters
    )


def learner_history(
    spark: SparkSession, data_dir: str, user_id: str, records_dir: str | None = None
) -> DataFrame:
    """Return one account's purchases, newest first."""
    if records_dir:
        return explorer.explode_history_entries(
            PublishedRecords(spark, records_dir).pages_of(user_id)
        ).orderBy("row_no")
    tables = Tables(spark, data_dir)
    return explorer.purchase_history(
        explorer.filter_by_user(tables.enrollments, user_id), tables.courses
    ).orderBy("row_no")


def _load_profile_cards(tables: Tables, segments_dir: str | None) -> DataFrame:
    segments = load_stored_segments(tables, segments_dir)
    return (
        current_cards(tables)
        if segments is None
        else explorer.profile_cards(segments, tables.learners)
    )
