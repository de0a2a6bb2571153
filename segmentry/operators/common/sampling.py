"""Deterministic uniform sampling by key hash, independent of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.operators.common.joins import lookup_join


def ticket(key_col: str, seed: int) -> Column:
    """Hash each key to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_col), 11) / float(1 << 53)


def _passes_sampling_threshold(
    hash_value: Column, size: int | Column, population_size: Column
) -> Column:
    """Pre-filter to the lowest hash values, so only about ``size`` rows need sorting whatever the population size.

    The threshold is more than ten standard deviations above the expected cut-off for the sample.
    """
    return hash_value * population_size < F.lit(size) + 12 * F.sqrt(F.lit(size)) + 100


def draw(df: DataFrame, key_col: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement, or all rows if there are fewer, ordered by key hash."""
    hash_value = ticket(key_col, seed)
    return (
        df.filter(_passes_sampling_threshold(hash_value, size, F.lit(df.count())))
        .orderBy(hash_value, key_col)
        .limit(size)
    )


def sample_per_group(
    df: DataFrame, group_col: str, key_col: str, size: int | Column, seed: int
) -> DataFrame:
    """Sample ``size`` rows from each non-null group, or all rows of a smaller group.

    Adds ``place``, the 1-based rank within the group's sample, and ``group_rows``, the group's row count.
    ``size`` may be an expression over ``group_rows``.
    """
    hash_value = ticket(key_col, seed)
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias("group_rows"))
    candidates = lookup_join(df, group_sizes, [group_col]).filter(
        _passes_sampling_threshold(hash_value, size, F.col("group_rows"))
    )
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(hash_value, key_col)
    )
    return candidates.withColumn("place", rank).filter(F.col("place") <= size)
