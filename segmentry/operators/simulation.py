"""Generate a synthetic purchase log with known learner archetypes, for demos and for validating clustering.

Every random value is a hash of the seed, a salt and the user id, so the output is independent of row order and
partitioning, and task retries produce the same rows. Each learner is joined only to the courses sampled for them.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.sizing import materialize

# Ids of the course pools to sample from. Each category has its own pool, with ids starting at _ONE_CATEGORY.
_CATALOGUE, _CERTIFICATIONS, _ONE_CATEGORY = range(3)


class Archetype(NamedTuple):
    """A learner type: its ``share`` of learners, course count range (``fewest`` to ``most``) and course ``pool``."""

    name: str
    share: float
    fewest: int
    most: int
    pool: int


# Simulation parameters: learner archetypes, price range per course type, and purchase date range.
ARCHETYPES = (
    Archetype("explorer", 0.4, 8, 19, _CATALOGUE),
    Archetype("specialist", 0.35, 4, 9, _ONE_CATEGORY),
    Archetype("career_focused", 0.25, 2, 5, _CERTIFICATIONS),
)
PRICES = {"Free": (0, 0), "Paid": (299, 2499)}
OTHER_PRICES = (1999, 7999)
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2025, 12, 31)


def simulate_purchases(
    learners: DataFrame, courses: DataFrame, seed: int = 42
) -> DataFrame:
    """Generate purchases with ``user_id``, ``course_id``, ``archetype``, ``transaction_date`` and ``amount``.

    Random values are uniform and independent, and courses are sampled without replacement. An empty pool falls back
    to the full catalogue. If a pool is smaller than the sample size, all of its courses are selected.
    """

    def random_int(
        salt: str, low: int | Column, high: int | Column, *extra_keys: Column | str
    ) -> Column:
        return low + F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), "user_id", *extra_keys),
            F.lit(high - low + 1),
        )

    course_pools = materialize(_build_course_pools(courses))
    has_certifications, max_pool_id = course_pools.agg(
        F.bool_or(F.col("pool") == _CERTIFICATIONS), F.max("pool")
    ).first()
    pool_ids = {_CERTIFICATIONS: F.lit(_CERTIFICATIONS)} if has_certifications else {}
    if (max_pool_id or 0) >= _ONE_CATEGORY:
        pool_ids[_ONE_CATEGORY] = random_int("category", _ONE_CATEGORY, max_pool_id)

    def build_profile(archetype: Archetype, cumulative_share: float) -> Column:
        pool = pool_ids.get(archetype.pool, F.lit(_CATALOGUE)).cast("int")
        sample_size = random_int("length", archetype.fewest, archetype.most)
        fields = (
            F.lit(archetype.name).alias("archetype"),
            pool.alias("pool"),
            sample_size.alias("wanted"),
        )
        return F.when(
            random_int("archetype", 1, 10**6) <= round(cumulative_share * 10**6),
            F.struct(*fields),
        )

    # Floyd's algorithm (Bentley and Floyd, 1987) samples uniformly without replacement, with one draw per position.
    def sample_position(acc: Column, upper_bound: Column) -> Column:
        position = random_int("course", 1, upper_bound, upper_bound)
        return F.array_append(
            acc,
            F.when(F.array_contains(acc, position), upper_bound).otherwise(position),
        )

    profile = F.coalesce(
        *map(
            build_profile,
            ARCHETYPES,
            accumulate(archetype.share for archetype in ARCHETYPES),
        )
    ).alias("habits")
    buyers = learners.select("user_id", profile).select("user_id", "habits.*")
    with_pool_size = lookup_join(
        buyers, course_pools.groupBy("pool").agg(F.count("*").alias("size")), ["pool"]
    )
    upper_bounds = F.expr("sequence(greatest(size - wanted + 1, 1), size)")
    positions = F.aggregate(
        upper_bounds, F.array().cast("array<long>"), sample_position
    )
    purchases = lookup_join(
        with_pool_size.withColumn("place", F.explode(positions)),
        course_pools,
        ["pool", "place"],
    )

    def random_cents(price_range: tuple[int, int]) -> Column:
        return random_int(
            "amount", 100 * price_range[0], 100 * price_range[1], "course_id"
        )

    cents_by_type = (
        F.when(F.col("course_type") == course_type, random_cents(price_range))
        for course_type, price_range in PRICES.items()
    )
    amount = (
        F.coalesce(*cents_by_type, random_cents(OTHER_PRICES)).cast("decimal(18,0)")
        / 100
    )
    purchase_date = F.date_add(
        F.lit(FIRST_DAY.isoformat()),
        random_int("day", 0, (LAST_DAY - FIRST_DAY).days, "course_id").cast("int"),
    )
    detail_columns = purchase_date.cast("string").alias(
        "transaction_date"
    ), amount.cast("decimal(18,2)").alias("amount")
    return purchases.select("user_id", "course_id", "archetype", *detail_columns)


def _build_course_pools(courses: DataFrame) -> DataFrame:
    """Return one row per ``pool`` and course, with the course's 1-based position in the pool as ``place``."""
    category_rank = F.dense_rank().over(
        Window.partitionBy(F.isnull("course_category")).orderBy("course_category")
    )
    pool_ids = F.array(
        F.lit(_CATALOGUE),
        F.when(F.col("course_type") == "Certification", _CERTIFICATIONS),
        F.when(F.col("course_category").isNotNull(), _ONE_CATEGORY - 1 + category_rank),
    )
    pool_courses = courses.withColumn("pools", pool_ids).withColumn(
        "pool", F.explode(F.array_compact("pools"))
    )
    position = (
        F.row_number()
        .over(Window.partitionBy("pool").orderBy("course_id"))
        .cast("bigint")
    )
    return pool_courses.select(
        "pool", position.alias("place"), "course_id", "course_type"
    )
