"""Skew-tolerant joins using broadcasting or key salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.operators.common.sizing import (
    materialize,
    materialize_with_broadcast_check,
)

# A key with more rows than this is split over several tasks.
HOT_KEY_ROWS = 100_000
# Hot keys are detected from a sample. Missing one causes skew but does not affect correctness.
_SAMPLED_ROWS_PER_TASK = 200
# Caps the size of the hot key broadcast. Any further key has under 0.01% of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with a bounded number of rows per key, sized once for reuse across joins."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Materialize ``df`` and record whether it is small enough to broadcast."""
        return cls(*materialize_with_broadcast_check(df))

    def joined_to(
        self,
        skewed_df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        rows_per_task: int = HOT_KEY_ROWS,
    ) -> DataFrame:
        """Join ``skewed_df`` to this table, using a broadcast join if it is small and :func:`salted_join` otherwise."""
        if self.is_small:
            return skewed_df.join(F.broadcast(self.rows), list(join_keys), how)
        return salted_join(
            skewed_df, self.rows, join_keys, how, rows_per_task=rows_per_task
        )


def find_hot_keys(
    df: DataFrame, key_col: str, rows_per_task: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return up to ``_MAX_HOT_KEYS`` keys with too many rows for one task, and the number of ``salts`` each needs."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    num_salts = F.ceil(F.count("*") / (fraction * rows_per_task)).alias("salts")
    hot_keys = (
        df.sample(fraction, seed=0).groupBy(key_col).agg(num_salts).filter("salts > 1")
    )
    return hot_keys.orderBy(F.desc("salts")).limit(_MAX_HOT_KEYS)


def lookup_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    rows_per_task: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner or left equi-join ``skewed_df``, which may have hot keys, to ``lookup_df``.

    ``lookup_df`` must have a bounded number of rows per key. It is broadcast if its measured size is small enough.
    Otherwise this falls back to :func:`salted_join`.
    """
    return LookupTable.of(lookup_df).joined_to(skewed_df, join_keys, how, rows_per_task)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    rows_per_task: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner or left shuffle equi-join that salts the hot keys of ``skewed_df``, which is read twice.

    Each hot key's rows are distributed over as many salts as its estimated count requires. Only the ``lookup_df``
    rows for those keys are replicated, once per salt.
    """
    # Wrap the join key in a struct so that a hot null key is also detected and salted.
    skewed_df, lookup_df = (
        df.withColumn("hot_key", F.struct(*join_keys)) for df in (skewed_df, lookup_df)
    )
    hot_keys = F.broadcast(
        materialize(find_hot_keys(skewed_df, "hot_key", rows_per_task))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, "hot_key", "left")
            .fillna({"salts": 1})
            .withColumn("salt", salt)
            .drop("hot_key", "salts")
        )

    # Hashing the partition ID spreads exact duplicates too. Unlike a random salt, it is stable across task retries.
    salted_df = add_salt(
        skewed_df,
        F.pmod(F.xxhash64(*skewed_df.columns, F.spark_partition_id()), "salts"),
    )
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")
