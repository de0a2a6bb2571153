"""Descriptive statistics for any table: shapes, null and value counts, dispersion, histograms and correlations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.numbers import safe_divide
from segmentry.operators.common.ordering import top_n_rows, with_prefix_sums
from segmentry.operators.common.sizing import as_lookup, materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def to_metric_rows(
    df: DataFrame, topic: str, item: Column | str, value_column: str
) -> DataFrame:
    """Convert metrics to the long format shared by reports: ``topic``, ``item`` and ``metric_value``."""
    return df.select(F.lit(topic), item, F.col(value_column).cast("double")).toDF(
        "topic", "item", "metric_value"
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column count of each named table."""
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in every column of each named table, in one pass per table."""
    return union_all(
        df.agg(*(F.count_if(F.isnull(column)).alias(column) for column in df.columns))
        .unpivot([], df.columns, "column_name", "null_count")
        .select(F.lit(name).alias("table_name"), "column_name", "null_count")
        for name, df in tables.items()
    )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows, sorted by all columns for determinism, with each row's JSON in ``row_text``."""
    head_df = top_n_rows(
        df, [F.asc_nulls_last(column) for column in df.columns], num_rows
    )
    return head_df.withColumn(
        "row_text", F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    )


def value_counts(df: DataFrame, column: str, count_column: str) -> DataFrame:
    """Count the rows for each non-null value of ``column``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(count_column))
    )


def value_shares(df: DataFrame, column: str, count_column: str) -> DataFrame:
    """Return :func:`value_counts` with each value's ``percent_share`` of the non-null rows."""
    total = df.agg(F.count(column)).scalar()
    return value_counts(df, column, count_column).withColumn(
        "percent_share", 100.0 * F.col(count_column) / total
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact, interpolated quartiles per group and numeric column.

    Spark's ``percentile`` collects all distinct values of a group in one task. Here the distinct values are
    range-partitioned and ranked by cumulative count, and only those at a quartile position are kept. The grouping
    columns must have low cardinality, as cluster ids do.
    """
    group_keys = [*by, "feature_name"]
    numeric_df = df.select(*by, *(F.col(column).cast("double") for column in columns))
    if not by:
        # An all-null row affects no statistic, but ensures that an empty table still produces summary rows.
        numeric_df = numeric_df.unionByName(
            df.sparkSession.range(1).select(), allowMissingColumns=True
        )
    values_df = numeric_df.unpivot(list(by), list(columns), "feature_name", "value")
    summary_df = values_df.groupBy(*group_keys).agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    preceding_window = Window.orderBy(*group_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_df = as_lookup(
        summary_df.withColumn(
            "group_start", F.zeroifnull(F.sum("value_count").over(preceding_window))
        )
    )

    frequencies_df = (
        values_df.filter(F.col("value").isNotNull())
        .groupBy(*group_keys, "value")
        .count()
    )
    cumulative_df = with_prefix_sums(
        frequencies_df, [*group_keys, "value"], {"start": "count"}
    ).join(summary_df, group_keys)
    quartiles_df = cumulative_df.groupBy(*group_keys).agg(
        *(_quantile(p).alias(name) for name, p in QUARTILES.items())
    )
    return summary_df.join(quartiles_df, group_keys, "left").select(
        *group_keys,
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that linearly interpolates at ``p * (n - 1)`` from a group's cumulative value counts."""
    position = (F.col("value_count") - 1) * probability
    start_index = F.col("start") - F.col("group_start")
    lower = F.max(F.when(start_index <= F.floor(position), F.col("value")))
    upper = F.max(F.when(start_index <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def histogram(
    df: DataFrame, column: str, num_bins: int, count_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins between the minimum and maximum, including empty bins.

    All groups share the same bin edges, and the maximum falls in the last bin. A constant column is given a range
    of 1. Rows with a null value or group key are dropped.
    """
    non_null_df = df.select(*by, F.col(column).cast("double").alias("value")).dropna()
    frequencies_df = materialize(non_null_df.groupBy(*by, "value").count())
    low, high = frequencies_df.agg(
        F.zeroifnull(F.min("value")), F.zeroifnull(F.max("value"))
    ).first()
    if low == high:
        low, high = low - 0.5, high + 0.5

    bin_no = F.least(
        F.floor((F.col("value") - low) * num_bins / (high - low)), F.lit(num_bins - 1)
    ).cast("int")
    binned_df = frequencies_df.select(*by, bin_no.alias("bin_no"), "count")
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    zero_counts_df = (
        frequencies_df.select(*by, F.lit(0).alias("count"))
        .distinct()
        .withColumn("bin_no", all_bins)
    )

    def bin_edge(index: Column) -> Column:
        return index * (high - low) / num_bins + low

    return (
        binned_df.unionByName(zero_counts_df)
        .groupBy(*by, "bin_no")
        .agg(F.sum("count").alias(count_column))
        .withColumns(
            {
                "bin_low": bin_edge(F.col("bin_no")),
                "bin_high": bin_edge(F.col("bin_no") + 1),
            }
        )
        .select(*by, "bin_no", "bin_low", "bin_high", count_column)
    )


def correlations(df: DataFrame, columns: Sequence[str], count_column: str) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, over the rows where both are non-null.

    The result is null if either column is constant over those rows. Each unordered pair is aggregated once.
    """
    pairs_sql = ", ".join(
        f"named_struct('pair', {index}, 'a', double({a}), 'b', double({b}))"
        for index, (a, b) in enumerate(combinations_with_replacement(columns, 2))
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = safe_divide(
        F.covar_pop("a", "b"), F.sqrt(F.var_pop("a") * F.var_pop("b"))
    )
    names = F.lit([list(pair) for pair in combinations_with_replacement(columns, 2)])[
        F.col("pair")
    ]
    coefficient = F.when(names[0] == names[1], 1.0).otherwise(
        F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    )
    return (
        df.selectExpr(f"inline(array({pairs_sql}))")
        .dropna()
        .groupBy("pair")
        .agg(
            F.when(both_vary, coefficient).alias("correlation"),
            F.count("*").alias(count_column),
        )
        .join(
            df.sparkSession.range(len(columns) * (len(columns) + 1) // 2).toDF("pair"),
            "pair",
            "right",
        )
        .withColumn(
            "names", F.explode(F.array_distinct(F.array(names, F.reverse(names))))
        )
        .selectExpr(
            "names[0] AS feature_a",
            "names[1] AS feature_b",
            "correlation",
            count_column,
        )
        .fillna({count_column: 0})
    )
