"""Segment-aware promotions: category affinities, cross-category recommendations and course bundles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.numbers import safe_divide
from segmentry.operators import purchases
from segmentry.operators.common.ordering import balanced_sort, with_row_number
from segmentry.operators.common.sizing import (
    as_lookup,
    materialize,
    materialize_with_count,
)
from segmentry.operators.preferences import standing

# Baskets up to this size are exploded without a shuffle; larger ones are repartitioned first to avoid skew.
_MAX_SHORT_BASKET_SIZE = 64
_FIRST_PAGE, _LONGEST_PAGE = 64, 32_768


def category_affinity(
    enrollments: DataFrame, courses: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return each cluster's share of purchases per category and its lift over the share across all clusters."""
    counts = (
        enrollments.join(
            courses.filter(F.col("course_category").isNotNull()), "course_id"
        )
        .groupBy("user_id", "course_category")
        .count()
        .join(clusters, "user_id")
        .groupBy("cluster_id", "course_category")
        .agg(
            F.sum("count").alias("enrollment_count"), F.count("*").alias("buyer_count")
        )
    )

    def sum_enrollments_by(*partition_cols: str) -> Column:
        """Sum the enrollment counts over a window. The input has only one row per cluster and category."""
        return F.sum("enrollment_count").over(Window.partitionBy(*partition_cols))

    cluster_share = F.col("enrollment_count") / sum_enrollments_by("cluster_id")
    platform_share = sum_enrollments_by("course_category") / sum_enrollments_by()
    return counts.withColumns(
        {"cluster_share": cluster_share, "lift": cluster_share / platform_share}
    )


def explode_owned_courses(learners: DataFrame) -> DataFrame:
    """Explode ``holdings`` into one row per learner and owned course, keeping ``cluster_id``."""
    return learners.select(
        "user_id", "cluster_id", F.inline(F.array_distinct("holdings"))
    )


def recommend_cross_category_courses(
    learners: DataFrame,
    courses: DataFrame,
    enrollments: DataFrame,
    cluster_users: DataFrame,
    held: DataFrame | None = None,
) -> DataFrame:
    """Recommend one course from the most related untried category to each registered learner in ``cluster_users``.

    Categories are related by co-occurrence: the number of registered learners who bought from both. The course is
    the one that ``cluster_users`` bought most, with ties broken by rating. Pass their :func:`explode_owned_courses`
    output as ``held`` to avoid one scan of the purchase log.
    """
    if held is None:
        held = purchases.course_ownership(enrollments).join(
            cluster_users, "user_id", "left_semi"
        )
    # Build the sort key after the last shuffle, where it would take twice as many bytes as its source columns.
    preference_key = standing(
        F.col("course_category"), F.col("enrollment_count"), F.col("first_enrolled_on")
    )
    preferences = materialize(
        _owned_categories(enrollments, courses)
        .join(learners, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(
            F.min(preference_key)["value"].alias("preferred_category"),
            F.sort_array(F.collect_list("course_category")).alias("tried"),
        )
    )
    related_categories = as_lookup(_rank_related_categories(preferences))
    untried_categories = F.filter(
        "neighbours",
        lambda related: ~F.array_contains("tried", related["bridge_category"]),
    )
    return (
        preferences.join(cluster_users, "user_id", "left_semi")
        .join(related_categories, "preferred_category")
        .select(
            "user_id", "preferred_category", F.inline(F.slice(untried_categories, 1, 1))
        )
        .join(as_lookup(_top_course_per_category(courses, held)), "bridge_category")
        .select(
            "user_id",
            "preferred_category",
            "bridge_category",
            "shared_buyers",
            "course_id",
        )
    )


def _owned_categories(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute :func:`purchases.course_ownership` per category instead of per course."""
    category_purchases = enrollments.join(courses, "course_id").withColumn(
        "course_id", F.col("course_category")
    )
    return purchases.course_ownership(category_purchases).withColumnRenamed(
        "course_id", "course_category"
    )


def _rank_related_categories(preferences: DataFrame) -> DataFrame:
    """Rank each category's related categories by shared buyers, pre-aggregating identical category sets."""
    cooccurrences = (
        preferences.groupBy("tried")
        .count()
        .withColumn("preferred_category", F.explode("tried"))
        .withColumn(
            "bridge_category",
            F.explode(F.array_remove("tried", F.col("preferred_category"))),
        )
        .groupBy("preferred_category", "bridge_category")
        .agg(F.sum("count").alias("shared_buyers"))
    )
    entry = F.struct(
        (-F.col("shared_buyers")).alias("remoteness"),
        "bridge_category",
        "shared_buyers",
    )
    return cooccurrences.groupBy("preferred_category").agg(
        F.sort_array(F.collect_list(entry)).alias("neighbours")
    )


def _top_course_per_category(courses: DataFrame, held: DataFrame) -> DataFrame:
    course_sales = held.groupBy("course_id").agg(
        F.sum("enrollment_count").alias("sold")
    )
    rank_window = Window.partitionBy("course_category").orderBy(
        F.desc_nulls_last("sold"), F.desc_nulls_last("course_rating"), "course_id"
    )
    return (
        courses.join(course_sales, "course_id", "left")
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select(F.col("course_category").alias("bridge_category"), "course_id")
    )


def course_bundles(
    enrollments: DataFrame,
    courses: DataFrame,
    clusters: DataFrame,
    min_buyers: int = 3,
    min_support_denominator: int = 1000,
    held: DataFrame | None = None,
) -> DataFrame:
    """Find frequent pairs of courses from different categories in each cluster.

    A pair needs at least ``min_buyers`` owners and a support of at least ``1 / min_support_denominator``.
    It cannot be more frequent than either of its courses, so infrequent courses are pruned from the baskets before
    pairs are counted (the Apriori principle). Map-side aggregation limits the shuffle to one row per task, cluster
    and pair of frequent courses, regardless of the number of learners. Pass the cluster members'
    :func:`explode_owned_courses` output as ``held`` to avoid scanning the purchase log.
    """

    def is_frequent(buyer_count_col: str) -> Column:
        return (F.col(buyer_count_col) >= min_buyers) & (
            F.col(buyer_count_col) * min_support_denominator >= F.col("cluster_size")
        )

    if held is None:
        held = purchases.course_ownership(enrollments).join(clusters, "user_id")
    categorised = held.join(
        courses.filter(F.col("course_category").isNotNull()), "course_id"
    )
    owned_courses = materialize(
        categorised.select("user_id", "cluster_id", "course_id", "course_category")
    )
    frequent_courses = as_lookup(
        owned_courses.groupBy("cluster_id", "course_id")
        .agg(F.count("*").alias("owners"))
        .join(
            clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")),
            "cluster_id",
        )
        .filter(is_frequent("owners"))
    )
    baskets = (
        owned_courses.join(frequent_courses, ["cluster_id", "course_id"], "left_semi")
        .groupBy("cluster_id", "user_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("course_id", "course_category"))
            ).alias("basket")
        )
    )
    course_a_counts = frequent_courses.selectExpr(
        "cluster_id", "course_id AS course_a", "owners AS owners_a", "cluster_size"
    )
    course_b_counts = frequent_courses.selectExpr(
        "cluster_id", "course_id AS course_b", "owners AS owners_b"
    )
    shared_buyers = F.col("shared_buyers").cast("double")
    return (
        _count_cross_category_pairs(baskets)
        .join(course_a_counts, ["cluster_id", "course_a"])
        .filter(is_frequent("shared_buyers"))
        .join(course_b_counts, ["cluster_id", "course_b"])
        .select(
            "cluster_id",
            "course_a",
            "course_b",
            "shared_buyers",
            safe_divide(shared_buyers, F.col("cluster_size")).alias("support"),
            safe_divide(
                shared_buyers * F.col("cluster_size"),
                F.col("owners_a").cast("double") * F.col("owners_b"),
            ).alias("lift"),
        )
    )


def best_unowned_bundles(learners: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return each learner's most popular bundle with neither course in their ``holdings``, if there is one.

    Bundles are scanned in pages of increasing size, and matched learners are excluded from later pages. The cost
    per learner therefore depends on the rank of the matching bundle, not on the total number of bundles.
    """
    sort_order = [F.desc("shared_buyers"), F.col("course_a"), F.col("course_b")]
    # Materialize first: sorting reads its input twice, which would recompute the pair counts.
    ranked, bundle_count = materialize_with_count(
        with_row_number(balanced_sort(materialize(bundles), sort_order), "place")
    )
    entries = F.sort_array(
        F.collect_list(F.struct("place", F.array("course_a", "course_b").alias("pair")))
    )
    first_unowned_bundle = F.get(
        F.filter("page", lambda pair: ~F.arrays_overlap(pair, "owned")), 0
    )

    unmatched = learners.select("user_id", F.col("holdings.course_id").alias("owned"))
    matched_dfs = []
    offset = 0
    page_size = _FIRST_PAGE
    unmatched_count = True
    while not matched_dfs or (unmatched_count and offset < bundle_count):
        page = (
            ranked.filter(F.col("place").between(offset + 1, offset + page_size))
            .agg(entries["pair"])
            .scalar()
        )
        page_results = unmatched.withColumn("page", page).select(
            *unmatched.columns, first_unowned_bundle.alias("course_ids")
        )
        page_results, unmatched_count = materialize_with_count(
            page_results, F.isnull("course_ids").cast("int")
        )
        matched_dfs.append(
            page_results.filter("course_ids IS NOT NULL").select(
                "user_id", "course_ids"
            )
        )
        unmatched = page_results.filter("course_ids IS NULL").drop("course_ids")
        offset = offset + page_size
        page_size = min(8 * page_size, _LONGEST_PAGE)
    return reduce(DataFrame.union, matched_dfs)


def _count_cross_category_pairs(baskets: DataFrame) -> DataFrame:
    """Count cross-category course pairs per cluster. Large baskets are chunked and repartitioned across tasks."""
    chunks = baskets.withColumn(
        "first",
        F.explode(
            F.sequence(F.lit(1), F.size("basket"), F.lit(_MAX_SHORT_BASKET_SIZE))
        ),
    )
    is_short = F.size("basket") <= _MAX_SHORT_BASKET_SIZE
    subsequent_courses = F.slice(
        "basket", F.col("first") + F.col("position") + 1, F.size("basket")
    )
    return (
        chunks.filter(is_short)
        .unionByName(chunks.filter(~is_short).repartition("user_id", "first"))
        .select(
            "*",
            F.posexplode(
                F.slice("basket", F.col("first"), _MAX_SHORT_BASKET_SIZE)
            ).alias("position", "a"),
        )
        .select("cluster_id", "a", F.explode(subsequent_courses).alias("b"))
        .filter(F.col("a.course_category") != F.col("b.course_category"))
        .groupBy(
            "cluster_id",
            F.col("a.course_id").alias("course_a"),
            F.col("b.course_id").alias("course_b"),
        )
        .agg(F.count("*").alias("shared_buyers"))
    )
