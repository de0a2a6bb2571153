"""Features for every account in the purchase log, including unregistered accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.numbers import MONEY_TOTAL
from segmentry.operators import features, purchases, timelines
from segmentry.sources.tables import Tables


def enriched_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: every purchase with its parsed date and course attributes.

    No rows are dropped. An invalid date or an unknown course produces nulls.
    """
    tables = Tables(spark, data_dir)
    return purchases.enrich_purchases(tables.enrollments, tables.courses).select(
        "user_id",
        "course_id",
        "enrolled_on",
        "amount",
        "received_at",
        *purchases.COURSE_ATTRIBUTES,
        "in_catalog",
    )


def buyer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each buyer's purchases, distinct courses and categories, spend, mean rating, and first and last date."""
    return _buyer_totals(Tables(spark, data_dir)).select(
        "user_id",
        F.col("rows_seen").alias("enrollment_count"),
        "total_courses",
        "total_categories",
        F.zeroifnull("total_spend").cast(MONEY_TOTAL).alias("total_spend"),
        features.mean_spend().alias("avg_spend"),
        features.mean_rating().alias("avg_rating"),
        F.col("first_day").alias("first_enrolled_on"),
        F.col("last_day").alias("last_enrolled_on"),
    )


def buyer_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each buyer's purchases by course level and derive their learning depth."""
    tables = Tables(spark, data_dir)
    return features.level_mix(tables.enrollments, tables.courses)


def buyer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's most frequent category and level, breaking ties by first purchase, then lexicographically."""
    return _buyer_totals(Tables(spark, data_dir)).select(
        "user_id",
        F.col("top_category.value").alias("preferred_category"),
        F.zeroifnull(-F.col("top_category.fewer_rows")).alias("category_rows"),
        F.col("top_level.value").alias("preferred_level"),
        F.zeroifnull(-F.col("top_level.fewer_rows")).alias("level_rows"),
    )


def enrollment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact gaps between each buyer's purchase dates, which the cadence feature only approximates."""
    return timelines.purchase_gaps(Tables(spark, data_dir).enrollments)


def _buyer_totals(tables: Tables) -> DataFrame:
    return features.buyer_totals(
        purchases.aggregate_purchases_by_buyer(tables.enrollments), tables.courses
    )
