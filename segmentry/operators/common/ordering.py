"""Global row numbers and running totals without shuffling all rows into a single partition.

Rows are range-partitioned and each partition is processed independently. The results are then combined using one
offset per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.operators.common.sizing import as_lookup, materialize

# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1
# Part files are numbered with five digits, so beyond this limit file name order would not match row order.
_MAX_SORTED_PARTITIONS = 100_000


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, row_number_col: str = "row_no"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task retains only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(row_number_col),
        *df.columns,
    )


def balanced_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort globally and materialize the result so that its partitioning stays fixed.

    The input partition ID breaks ties, so a heavily repeated sort key can span several output partitions.
    """
    tagged_df = df.withColumn("origin", F.spark_partition_id())
    range_keys = [*order_by, "origin"]
    exceeds_partition_limit = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_SORTED_PARTITIONS
    )
    partitioned_df = (
        tagged_df.repartitionByRange(_MAX_SORTED_PARTITIONS, *range_keys)
        if exceeds_partition_limit
        else tagged_df.repartitionByRange(*range_keys)
    )
    return materialize(partitioned_df.sortWithinPartitions(*order_by).drop("origin"))


def with_row_number(sorted_df: DataFrame, row_number_col: str) -> DataFrame:
    """Add a 1-based global row number to the output of :func:`balanced_sort`, without shuffling it again."""
    indexed_df = sorted_df.withColumns(
        {
            "part": F.spark_partition_id(),
            row_number_col: F.monotonically_increasing_id().bitwiseAND(
                _ROW_IN_PARTITION_MASK
            )
            + 1,
        }
    )
    offsets = _partition_offsets(indexed_df, {"rows_before": F.lit(1)})
    numbered_df = indexed_df.join(offsets, "part").withColumn(
        row_number_col, F.col(row_number_col) + F.col("rows_before")
    )
    return numbered_df.select(row_number_col, *sorted_df.columns)


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], sum_cols: Mapping[str, str]
) -> DataFrame:
    """For each ``name: column`` in ``sum_cols``, add ``name`` as the sum of ``column`` over all preceding rows.

    ``order_by`` must uniquely identify each row.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("part", F.spark_partition_id())
    )
    offsets = _partition_offsets(
        partitioned_df, {name: F.col(column) for name, column in sum_cols.items()}
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.col(name) + F.zeroifnull(F.sum(column).over(window))
        for name, column in sum_cols.items()
    }
    return partitioned_df.join(offsets, "part").withColumns(prefix_sums).drop("part")


def _partition_offsets(df: DataFrame, sum_cols: Mapping[str, Column]) -> DataFrame:
    """Return one row per partition, with the sums over all preceding partitions."""
    sums = df.groupBy("part").agg(
        *(F.sum(value).alias(name) for name, value in sum_cols.items())
    )
    window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return as_lookup(
        sums.select(
            "part",
            *(F.zeroifnull(F.sum(name).over(window)).alias(name) for name in sum_cols),
        )
    )
