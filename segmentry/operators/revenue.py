"""Revenue and demand metrics from the purchase log. Monetary amounts are summed as exact decimals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.dates import truncate_to_month, year_month
from segmentry.functions.numbers import safe_divide, sum_counts, sum_money
from segmentry.operators import purchases
from segmentry.operators.common.ordering import top_n_rows
from segmentry.operators.profiling import QUARTILES

UNASSIGNED = "Unassigned"

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _partial_sales_aggregates() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.count("amount").alias("priced_rows"),
        F.sum("amount").alias("spend"),
    ]


def _mean_amount() -> Column:
    return safe_divide(F.sum("spend"), F.sum("priced_rows")).alias("avg_amount")


def platform_totals(enrollments: DataFrame) -> DataFrame:
    """Return a single row with total revenue, mean amount, distinct buyers and purchase count."""
    return (
        enrollments.groupBy("user_id")
        .agg(*_partial_sales_aggregates())
        .agg(
            sum_money("spend").alias("total_revenue"),
            _mean_amount(),
            F.count("user_id").alias("active_learners"),
            sum_counts("rows").alias("enrollment_count"),
        )
    )


def monthly_sales(enrollments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate purchases and revenue by purchase month, with subtotals for rows that arrived in a later month.

    Undated rows are grouped under a null month. ``enrollments`` may be a streaming DataFrame.
    """
    is_late = truncate_to_month(F.col("received_at")) > truncate_to_month(
        F.col("enrolled_on")
    )
    return (
        purchases.with_purchase_date(enrollments)
        .groupBy(truncate_to_month(F.col("enrolled_on")).alias("year_month"), *by)
        .agg(
            F.count("*").alias("enrollment_count"),
            sum_money("amount").alias("revenue"),
            F.count_if(is_late).alias("late_count"),
            sum_money(F.when(is_late, F.col("amount"))).alias("late_revenue"),
        )
        .withColumn("year_month", year_month(F.col("year_month")))
    )


def category_demand(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Count purchases per category with at least one sale, ranked by ascending count."""
    return category_demand_from_sales(
        enrollments.groupBy("course_id").agg(F.count("*").alias("enrollment_count")),
        courses,
    )


def category_demand_from_sales(sales: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute :func:`category_demand` from pre-aggregated rows with a ``course_id`` and an ``enrollment_count``."""
    # An unpartitioned window is safe here because its input has one row per category.
    rank_window = Window.orderBy("enrollment_count", "course_category")
    return (
        sales.join(courses.filter(F.col("course_category").isNotNull()), "course_id")
        .groupBy("course_category")
        .agg(F.sum("enrollment_count").alias("enrollment_count"))
        .withColumn("sort_position", F.row_number().over(rank_window))
    )


def daily_category_sales(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Aggregate purchases and spend by category and arrival ``day``. ``enrollments`` may be a streaming DataFrame."""
    return (
        enrollments.join(
            courses.filter(F.col("course_category").isNotNull()), "course_id"
        )
        .groupBy(F.col("received_at").cast("date").alias("day"), "course_category")
        .agg(*_partial_sales_aggregates())
    )


def category_trend(daily_sales: DataFrame, window_days: int = 7) -> DataFrame:
    """Sum daily category sales over sliding windows of ``window_days`` days, with a one-day slide."""
    return (
        daily_sales.withColumn(
            "period_start",
            F.explode(
                F.array(*(F.date_sub("day", offset) for offset in range(window_days)))
            ),
        )
        .groupBy("period_start", "course_category")
        .agg(
            F.sum("rows").alias("enrollment_count"), sum_money("spend").alias("revenue")
        )
    )


def recent_purchases(enrollments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent purchases, ordered by parsed date so that malformed dates sort last."""
    df = purchases.with_purchase_date(enrollments).select(
        "user_id", "course_id", "enrolled_on", "amount"
    )
    tie_breakers = map(F.asc_nulls_last, ("user_id", "course_id", "amount"))
    return top_n_rows(df, [F.desc_nulls_last("enrolled_on"), *tie_breakers], limit)


def segment_sales(enrollments: DataFrame, segments: DataFrame) -> DataFrame:
    """Return monthly purchases, buyers, revenue and revenue share per segment. Unsegmented buyers are 'Unassigned'."""
    month_revenue = F.sum("revenue").over(Window.partitionBy("year_month"))
    return (
        purchases.filter_valid_dates(enrollments)
        .groupBy("user_id", truncate_to_month(F.col("enrolled_on")).alias("year_month"))
        .agg(*_partial_sales_aggregates())
        .join(segments, "user_id", "left")
        .groupBy(
            F.coalesce("segment_name", F.lit(UNASSIGNED)).alias("segment_name"),
            "year_month",
        )
        .agg(
            F.sum("rows").alias("enrollment_count"),
            F.count("user_id").alias("buyer_count"),
            sum_money("spend").alias("revenue"),
        )
        .withColumn("revenue_share", safe_divide(F.col("revenue"), month_revenue))
        .withColumn("year_month", year_month(F.col("year_month")))
    )


def drilldown(
    enrollments: DataFrame, courses: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute a cube of purchases, exact distinct buyers and revenue over the course ``dimensions``.

    Sales are additive, so they are pre-aggregated at the finest grain during the scan. Distinct buyer counts are not
    additive. For those, only buyer and course ids are shuffled, once, and the grouping sets are expanded within
    partitions of bounded size. The expanded rows are therefore neither shuffled nor spilled, and after
    deduplication each group's row count equals its distinct buyer count.
    """
    grouping_id = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(1 << bit) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        return df.withColumn("rolled_up", grouping_id).withColumns(masked_dimensions)

    sales = (
        enrollments.join(courses, "course_id", "left")
        .groupBy(*dimensions)
        .agg(*_partial_sales_aggregates())
    )
    buyer_dimensions = (
        purchases.aggregate_purchases_by_buyer(enrollments)
        .join(courses, "course_id", "left")
        .select("user_id", *dimensions)
    )
    buyer_counts = (
        expand_grouping_sets(buyer_dimensions)
        .distinct()
        .groupBy("rolled_up", *dimensions)
        .agg(F.count("*").alias("buyers"))
    )
    return (
        expand_grouping_sets(sales.filter("rows > 0"))
        .unionByName(buyer_counts, allowMissingColumns=True)
        .groupBy("rolled_up", *dimensions)
        .agg(
            F.sum("rows").alias("enrollment_count"),
            sum_counts("buyers").alias("active_learners"),
            sum_money("spend").alias("revenue"),
            _mean_amount(),
        )
    )


def estimate_active_learners(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month and category, with subtotals for each and a grand total.

    One HyperLogLog sketch is built per month and category; totals merge the sketches instead of rescanning the rows.
    """
    return (
        purchases.filter_valid_dates(enrollments.filter(F.col("user_id").isNotNull()))
        .join(courses.filter(F.col("course_category").isNotNull()), "course_id")
        .groupBy(
            truncate_to_month(F.col("enrolled_on")).alias("year_month"),
            "course_category",
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS).alias("buyers"),
        )
        .cube("year_month", "course_category")
        .agg(
            F.sum("rows").alias("enrollment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_learners"),
        )
        .withColumn("year_month", year_month(F.col("year_month")))
    )


def estimate_spend_quartiles(
    enrollments: DataFrame, courses: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the exact count, minimum and maximum, and the approximate quartiles, of purchase amounts per group."""
    quartiles = F.percentile_approx(
        "amount", list(QUARTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        enrollments.filter(F.col("amount").isNotNull())
        .join(courses, "course_id", "left")
        .groupBy(*by)
        .agg(
            F.count("*").alias("amount_count"),
            F.min("amount").alias("min_amount"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("amount").alias("max_amount"),
        )
    )
