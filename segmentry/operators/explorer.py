"""Build learner profiles and purchase histories in bulk for logged dashboard requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.operators import purchases
from segmentry.operators.common.joins import HOT_KEY_ROWS, lookup_join
from segmentry.operators.common.ordering import balanced_sort, with_row_number
from segmentry.operators.common.sizing import as_lookup, materialize, repartition_by_key

EXPLORER_PAGE = "explorer"
RECOMMENDATIONS_PAGE = "recommendations"
UNKNOWN_EMAIL = "N/A"

_HISTORY_ENTRY_COLUMNS = (
    "enrolled_on",
    "course_id",
    "course_category",
    "course_level",
    "course_type",
    "amount",
)
_PAGE_COLUMNS = ("history", "rows_before", "is_whole")
_HISTORY_PAGE_ROWS = 1000
_PAGES_PER_TASK = 5000


def filter_by_user(df: DataFrame, user_id: str) -> DataFrame:
    """Filter any table, such as segments or purchases, to one learner. The predicate is pushed down to the scan."""
    return df.filter(F.col("user_id") == user_id)


def page_requests(requests: DataFrame, page_name: str) -> DataFrame:
    """Return the deduplicated requests for one dashboard page."""
    return requests.filter(F.col("page_name") == page_name).drop("page_name").distinct()


def profile_cards(segments: DataFrame, learners: DataFrame) -> DataFrame:
    """Build a profile card for every user in ``segments``. Closed accounts keep their segment but no other details."""
    contacts = learners.select("user_id", "email", F.lit(True).alias("is_registered"))
    return (
        segments.join(contacts, "user_id", "left")
        .withColumn(
            "email",
            F.when(F.col("is_registered"), F.col("email")).otherwise(UNKNOWN_EMAIL),
        )
        .select(
            *(
                "user_id",
                "user_name",
                "age",
                "gender",
                "email",
                "cluster_id",
                "segment_name",
            ),
            *("total_courses", "total_spend", "avg_rating", "diversity_score"),
        )
    )


def purchase_history(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Return every purchase with its course details and its ``row_no`` in the buyer's history, newest first.

    A window partitioned by buyer would sort a hot account in a single task. Instead, all rows are sorted globally
    and ``row_no`` is derived from the offset to the buyer's first row.
    """
    purchases_df = purchases.with_purchase_date(enrollments).select(
        "user_id", "enrolled_on", "course_id", "amount"
    )
    order_by = [
        F.col("user_id"),
        F.desc_nulls_last("enrolled_on"),
        *map(F.asc_nulls_last, ("course_id", "amount")),
    ]
    numbered_df = with_row_number(
        balanced_sort(purchases_df, order_by), "position"
    ).withColumn("block", F.expr(f"position div {_HISTORY_PAGE_ROWS}"))
    # Replicate each buyer's start position to every block they span, so that the join has no hot keys.
    start_positions = (
        numbered_df.groupBy("user_id")
        .agg(
            F.min("position").alias("start"),
            F.sequence(F.min("block"), F.max("block")).alias("blocks"),
        )
        .select("user_id", "start", F.explode("blocks").alias("block"))
    )
    return (
        numbered_df.join(start_positions, ["user_id", "block"])
        .join(courses, "course_id", "left")
        .withColumn("row_no", (F.col("position") - F.col("start") + 1).cast("int"))
        .select("row_no", "user_id", *_HISTORY_ENTRY_COLUMNS)
    )


def requested_histories(
    requests: DataFrame, enrollments: DataFrame, courses: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the purchase history for each request whose learner has a cluster assignment.

    Histories are paginated and each learner's requests are salted, so the work per task stays bounded even for a
    very large, frequently requested account.
    """
    request_keys = materialize(requests.select("request_id", "user_id"))
    requested_users = (
        request_keys.select("user_id").distinct().join(clusters, "user_id", "left_semi")
    )
    history = purchase_history(
        lookup_join(enrollments, requested_users, ["user_id"]), courses
    )
    pages = materialize(
        history.groupBy(
            "user_id", F.expr(f"row_no div {_HISTORY_PAGE_ROWS}").alias("page")
        ).agg(F.collect_list(F.struct(*history.columns)).alias("entries"))
    )
    request_pages = lookup_join(
        request_keys,
        pages.groupBy("user_id").agg(F.max("page").alias("last_page")),
        ["user_id"],
    )
    request_pages = request_pages.withColumn(
        "page", F.explode(F.sequence(F.lit(0), "last_page"))
    )
    repartitioned_df = repartition_by_key(request_pages, "request_id", "page")
    joined_df = lookup_join(
        repartitioned_df, pages, ["user_id", "page"], rows_per_task=_PAGES_PER_TASK
    )
    return joined_df.select("request_id", F.inline("entries"))


def build_record_pages(
    cards: DataFrame,
    enrollments: DataFrame,
    courses: DataFrame,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add a ``history`` array to every profile card, ordered as in :func:`purchase_history`.

    A regular account is aggregated into one row with ``is_whole`` set. A hot account's history is sorted across many
    tasks and split into pages, each of which repeats the card and stores its offset in ``rows_before``.
    """
    hot_user_ids = purchases.find_hot_accounts(enrollments, hot_rows)
    is_hot = F.col("user_id").isin(hot_user_ids)

    def collect_history(*order_by: Column) -> Column:
        keyed_entry = F.struct(
            *(field for key in order_by for field in (key.isNull(), key)),
            F.struct(*_HISTORY_ENTRY_COLUMNS).alias("entry"),
        )
        return F.sort_array(F.collect_list(keyed_entry))["entry"].alias("history")

    regular_histories = (
        purchases.with_purchase_date(
            enrollments.filter(F.col("user_id").isNotNull() & ~is_hot)
        )
        .repartition("user_id")
        .join(courses, "course_id", "left")
        .groupBy("user_id")
        .agg(
            collect_history(
                -F.unix_date("enrolled_on"), F.col("course_id"), F.col("amount")
            )
        )
    )
    single_page_cols = {
        "history": F.coalesce("history", F.array()),
        "rows_before": F.lit(0).cast("long"),
        "is_whole": F.lit(True),
    }
    regular_records = (
        cards.filter(~is_hot)
        .join(regular_histories, "user_id", "left")
        .withColumns(single_page_cols)
    )
    if not hot_user_ids:
        return regular_records
    hot_cards = as_lookup(cards.filter(is_hot))
    hot_histories = purchase_history(
        enrollments.filter(is_hot).join(hot_cards, "user_id", "left_semi"), courses
    )
    rows_before = F.expr(
        f"(row_no - 1) div {_HISTORY_PAGE_ROWS} * {_HISTORY_PAGE_ROWS}"
    ).alias("rows_before")
    hot_pages = (
        hot_histories.groupBy("user_id", rows_before)
        .agg(collect_history(F.col("row_no")))
        .join(hot_cards, "user_id")
    )
    return regular_records.unionByName(hot_pages.withColumn("is_whole", F.lit(False)))


def extract_profile_cards(pages: DataFrame) -> DataFrame:
    """Extract one profile card per learner from the output of :func:`build_record_pages`."""
    return pages.filter("rows_before = 0").drop(*_PAGE_COLUMNS)


def explode_history_entries(pages: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_record_pages` into :func:`purchase_history` rows, without merging pages."""
    entries = pages.select(
        "user_id", "rows_before", F.posexplode("history").alias("place", "entry")
    )
    return entries.selectExpr(
        "int(rows_before + place + 1) AS row_no", "user_id", "entry.*"
    )


def merge_record_pages(pages: DataFrame) -> DataFrame:
    """Merge the output of :func:`build_record_pages` into one row per learner.

    Only the pages of hot accounts are shuffled, with each account going to a single task.
    """
    card_cols = pages.drop(*_PAGE_COLUMNS).columns
    merged_history = F.flatten(
        F.sort_array(F.collect_list(F.struct("rows_before", "history")))["history"]
    )
    merged_df = pages.filter("NOT is_whole").groupBy(card_cols).agg(merged_history)
    return pages.filter("is_whole").select(*card_cols, "history").union(merged_df)
