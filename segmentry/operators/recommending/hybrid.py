"""Exact top-n recommendations for any number of learners, without scoring every learner-course pair.

A single ranking per cluster would be incorrect, because each learner's signals are min-max scaled over the courses
they do not own yet. However, the scaling bounds have low cardinality: they differ only for learners who own a
cluster's highest- or lowest-valued courses. The algorithm uses this in three steps.

1. Compute each learner's bounds by skipping owned courses at both ends of their cluster's rankings.
2. Group learners by *scale* (a cluster and a set of bounds) and preferred category into *cohorts*, whose members
   score every course identically. Rank the catalogue once per cohort, only to the depth its learners can need.
3. Remove each learner's owned courses from their cohort's shortlist and keep the first n.

The cost per learner is proportional to n plus the number of courses they own. Tables keyed by cluster or cohort
are broadcast after a size check, so these steps do not shuffle the learners. Above the broadcast threshold, large
clusters and cohorts are salted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.literals import array_literal
from segmentry.functions.numbers import sum_counts
from segmentry.operators import purchases
from segmentry.operators.common.joins import LookupTable, lookup_join
from segmentry.operators.common.sizing import (
    collect_bounded,
    materialize,
    repartition_by_key,
)
from segmentry.operators.recommending.scoring import (
    SCALING_BOUND_COLUMNS,
    DEFAULT_TOP_N,
    HYBRID_WEIGHTS,
    BlendWeights,
    ranking_sort_key,
    with_score,
)
from segmentry.operators.recommending.tastes import with_preferences

# Shared lists are bucketed by length (16, 64, 256, ...) so a learner's row never holds far more entries than needed.
_TIER_LENGTH_BASE = 4
_SHORTEST_TIER, _LONGEST_TIER = 2, 15
# Limits join fan-out per task: each scale is joined with the entire catalogue.
_SCALES_PER_TASK = 500


def _length_tier(required_length: Column) -> Column:
    """Return the smallest length tier that fits ``required_length`` courses."""
    tier = F.ceil(F.log(float(_TIER_LENGTH_BASE), required_length.cast("double"))).cast(
        "int"
    )
    return F.least(F.greatest(tier, F.lit(_SHORTEST_TIER)), F.lit(_LONGEST_TIER))


def _slice_to_tier(items: Column | str, tier: Column | str) -> Column:
    return F.slice(items, F.lit(1), F.pow(F.lit(_TIER_LENGTH_BASE), tier).cast("int"))


class Recommender:
    """Ranks unowned courses by popularity within the learner's cluster, rating and category match.

    ``learners`` has a ``cluster_id`` and the columns added by :func:`with_preferences`. ``cluster_candidates`` has
    one row per cluster and catalogue course, with its ``peer_popularity`` in that cluster. Recommendations depend
    only on these two tables, so they can be persisted and reused.
    """

    def __init__(self, learners: DataFrame, cluster_candidates: DataFrame) -> None:
        self.learners = learners
        self.shelves = LookupTable.of(cluster_candidates)
        self._extremes = LookupTable.of(self._rank_extremes())

    @cached_property
    def task_count(self) -> int:
        """Number of shuffle partitions for the learners, sized to bound the number of owned courses per task."""
        (row_count,) = self.learners.agg(sum_counts(F.size("holdings") + 1)).first()
        return purchases.task_count(self.learners.sparkSession, row_count)

    def learners_with(self, requests: DataFrame) -> DataFrame:
        """Inner join the learners with ``requests`` on ``user_id``, shuffling them only if ``requests`` is large."""
        request_lookup = LookupTable.of(requests)
        if request_lookup.is_small:
            return request_lookup.joined_to(self.learners, ["user_id"])
        learners, requests = (
            df.repartition(self.task_count, "user_id")
            for df in (self.learners, request_lookup.rows)
        )
        return learners.join(requests, "user_id")

    def with_bounds(self, learners: DataFrame) -> DataFrame:
        """Add the minimum and maximum popularity and rating over each learner's candidate courses."""
        owned_ids = F.col("holdings.course_id")

        def first_unowned_value(ranking: Column) -> Column:
            course_ids = F.slice(ranking, F.lit(1), F.size(owned_ids) + 1)["course_id"]
            position = F.array_position(
                course_ids, F.get(F.array_except(course_ids, owned_ids), 0)
            )
            return F.get(ranking, position.cast("int") - 1)["value"]

        tiered = learners.withColumn("tier", _length_tier(F.size(owned_ids) + 1))
        ranked = self._extremes.joined_to(tiered, ["cluster_id", "tier"], "left")
        return ranked.withColumns(
            {
                bound: first_unowned_value(F.col(bound))
                for bound in SCALING_BOUND_COLUMNS
            }
        ).drop("tier")

    def recommend(
        self,
        top_n: int | Column = DEFAULT_TOP_N,
        weights: BlendWeights = HYBRID_WEIGHTS,
        learners: DataFrame | None = None,
        among: Column | None = None,
    ) -> DataFrame:
        """Return one row per learner and ``list_rank``, with the course, its three signals and its score.

        ``learners`` restricts the job to a subset of :attr:`learners`; ``top_n`` may be one of its columns.
        ``among`` is a predicate that filters the courses; scores are still scaled over all candidates.
        """
        target_learners = self._with_cohort(
            self.learners if learners is None else learners, top_n
        )
        top_courses = lookup_join(
            target_learners,
            self._shortlists(_distinct_cohorts(target_learners), weights, among),
            ["cohort"],
        ).select(
            "*",
            F.posexplode(_top_unowned_courses("shortlist")).alias(
                "position", "course_id"
            ),
        )
        ranked = top_courses.withColumn("list_rank", F.col("position") + 1)
        ranked = ranked.drop("cohort", "shortlist", "position", "holdings")
        enriched = self.shelves.joined_to(ranked, ["cluster_id", "course_id"])
        return with_score(enriched, weights, F.col("preferred_category"))

    def lists_by_blend(
        self, weights_by_name: Mapping[str, BlendWeights], top_n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return one row per learner, with an array column of recommended course ids per named set of weights."""
        target_learners = self._with_cohort(self.learners, top_n)
        cohorts = _distinct_cohorts(target_learners)
        for name, weights in weights_by_name.items():
            shortlisted = lookup_join(
                target_learners, self._shortlists(cohorts, weights), ["cohort"]
            )
            target_learners = shortlisted.withColumn(
                name, _top_unowned_courses("shortlist")
            ).drop("shortlist")
        return target_learners.select(
            "user_id", "cluster_id", "preferred_category", *weights_by_name
        )

    def _rank_extremes(self) -> DataFrame:
        """Return the courses that can determine each scaling bound per cluster and tier, most extreme first."""

        def collect_sorted(column: str) -> Column:
            entry = F.struct(F.col(column).alias("value"), "course_id")
            return F.sort_array(
                F.collect_list(F.when(F.col(column).isNotNull(), entry))
            )

        rankings = self.shelves.rows.groupBy("cluster_id").agg(
            collect_sorted("peer_popularity").alias("by_popularity"),
            collect_sorted("course_rating").alias("by_rating"),
        )
        tiers = F.sequence(
            F.lit(_SHORTEST_TIER), _length_tier(F.size("by_popularity") + 1)
        )
        return rankings.withColumn("tier", F.explode(tiers)).select(
            "cluster_id",
            "tier",
            _slice_to_tier("by_popularity", "tier").alias("min_popularity"),
            _slice_to_tier(F.reverse("by_popularity"), "tier").alias("max_popularity"),
            _slice_to_tier("by_rating", "tier").alias("min_rating"),
            _slice_to_tier(F.reverse("by_rating"), "tier").alias("max_rating"),
        )

    def _with_cohort(self, learners: DataFrame, top_n: int | Column) -> DataFrame:
        with_top_n = learners.withColumn("top_n", F.greatest(F.lit(top_n), F.lit(0)))
        cohort = F.struct(
            F.struct("cluster_id", *SCALING_BOUND_COLUMNS).alias("scale"),
            "preferred_category",
            _length_tier(F.col("top_n").cast("bigint") + F.size("holdings")).alias(
                "tier"
            ),
        )
        return self.with_bounds(with_top_n).withColumn("cohort", cohort)

    def _shortlists(
        self, cohorts: DataFrame, weights: BlendWeights, among: Column | None = None
    ) -> DataFrame:
        """Return each cohort's ranked course ids, enough to leave n after removing any member's owned courses.

        Cohorts that differ only in preferred category share the ranking computation. Each scale has one ranking
        of all courses without the category match bonus, keyed by a null category, and one per category with it.
        The bonus never lowers a score, so a cohort's top courses are always among the top of these two rankings.
        """
        scales = (
            repartition_by_key(cohorts, "scale")
            .groupBy("scale")
            .agg(F.max("tier").alias("deepest_tier"))
        )
        candidates = (
            self.shelves.joined_to(
                scales.select("*", "scale.*"),
                ["cluster_id"],
                rows_per_task=_SCALES_PER_TASK,
            )
            .filter(F.lit(True) if among is None else among)
            .withColumn("favoured", _explode_category_keys(F.col("course_category")))
        )
        rankings = (
            with_score(candidates, weights, F.col("favoured.category"))
            .groupBy("scale", "favoured", "deepest_tier")
            .agg(
                _slice_to_tier(
                    F.sort_array(F.collect_list(ranking_sort_key())), "deepest_tier"
                ).alias("ranking")
            )
        )
        merged_ids = F.sort_array(
            F.flatten(F.collect_list(_slice_to_tier("ranking", "tier")))
        )["course_id"]
        return (
            cohorts.withColumn(
                "favoured", _explode_category_keys(F.col("preferred_category"))
            )
            .join(rankings, ["scale", "favoured"])
            .groupBy("cohort")
            .agg(
                _slice_to_tier(F.array_distinct(merged_ids), "cohort.tier").alias(
                    "shortlist"
                )
            )
        )


class HybridRecommender(Recommender):
    """A recommender built from a single scan of the purchase log.

    ``clusters`` holds the ``user_id`` and ``cluster_id`` of the learners who count as peers.
    ``new_users`` has the same schema; these users receive recommendations but do not contribute to popularity.
    """

    def __init__(
        self,
        courses: DataFrame,
        enrollments: DataFrame,
        clusters: DataFrame,
        new_users: DataFrame | None = None,
    ) -> None:
        users = clusters.withColumn("is_peer", F.lit(True))
        if new_users is not None:
            users = users.unionByName(new_users.withColumn("is_peer", F.lit(False)))
        learners = materialize(with_preferences(users, enrollments, courses))
        super().__init__(learners, _build_cluster_candidates(learners, courses))
        self._courses = courses

    def with_candidate_counts(self, learners: DataFrame) -> DataFrame:
        """Add each learner's count of unowned courses, overall and in their preferred category."""
        category_sizes = self._courses.groupBy(
            F.col("course_category").alias("preferred_category")
        ).count()
        counts = {
            "candidate_count": self._courses.agg(F.count("*")).scalar()
            - F.size("holdings"),
            "matching_count": F.zeroifnull(F.col("count") - F.col("preferred_owned")),
        }
        return (
            lookup_join(learners, category_sizes, ["preferred_category"], "left")
            .withColumns(counts)
            .drop("count")
        )


def _build_cluster_candidates(learners: DataFrame, courses: DataFrame) -> DataFrame:
    cluster_ids = [
        row[0]
        for row in collect_bounded(learners.select("cluster_id").distinct(), "clusters")
    ]
    popularity = (
        learners.filter("is_peer")
        .select("cluster_id", F.inline("holdings"))
        .groupBy("cluster_id", "course_id")
        .agg(F.sum("enrollment_count").alias("peer_popularity"))
    )
    candidates = courses.withColumn(
        "cluster_id", F.explode(array_literal(cluster_ids, "bigint"))
    )
    return candidates.join(popularity, ["cluster_id", "course_id"], "left").fillna(
        {"peer_popularity": 0}
    )


def _distinct_cohorts(learners: DataFrame) -> DataFrame:
    return materialize(learners.select("cohort").distinct()).select(
        "cohort", "cohort.*"
    )


def _explode_category_keys(category: Column) -> Column:
    """Explode into a null-category key plus ``category`` if it is not null. Keys are structs for null-safe joins."""
    join_keys = F.array(
        F.struct(F.lit(None).cast("string").alias("category")),
        F.struct(category.alias("category")),
    )
    return F.explode(
        F.slice(join_keys, F.lit(1), F.when(category.isNull(), 1).otherwise(2))
    )


def _top_unowned_courses(shortlist_col: str) -> Column:
    """Return the first ``top_n`` shortlisted courses that the learner does not own."""
    return F.slice(
        F.array_except(shortlist_col, "holdings.course_id"), F.lit(1), F.col("top_n")
    )
