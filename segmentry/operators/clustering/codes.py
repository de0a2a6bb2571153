"""Ordinal encoding of categorical features: each category's code is its index in lexicographic order."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.literals import array_literal
from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.ordering import balanced_sort, with_row_number
from segmentry.operators.common.sizing import materialize, create_local_df

CATEGORICAL_FEATURES = ("gender", "preferred_category", "preferred_level")
CODE_COLUMNS = {feature: f"{feature}_code" for feature in CATEGORICAL_FEATURES}

# Placeholder category for null values.
MISSING_VALUE = "nan"
# Up to this many categories, searching an array literal is faster than a join.
_MAX_INLINE_CLASSES = 64


def build_code_table(df: DataFrame) -> DataFrame:
    """Return one row per categorical feature and value, with its ``code`` and ``learner_count``."""
    numbered = with_row_number(
        balanced_sort(
            _count_categories(df), [F.col("feature_name"), F.col("feature_value")]
        ),
        "place",
    )
    offsets = numbered.groupBy("feature_name").agg(F.min("place").alias("first_place"))
    # Safe to broadcast: there is only one offset per feature.
    with_offsets = numbered.join(F.broadcast(offsets), "feature_name")
    return with_offsets.selectExpr(
        "feature_name",
        "feature_value",
        "int(place - first_place) AS code",
        "learner_count",
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Ordinal encoder backed by a lookup ``table`` of ``feature_name``, ``feature_value`` and ``code``.

    Gender is free text, so the table is unbounded. If it is small, ``listed`` holds each feature's values by code.
    """

    table: DataFrame = field(compare=False)
    listed: dict[str, list[str]] | None

    @classmethod
    def of(cls, df: DataFrame) -> CategoryEncoder:
        """Fit an encoder on the categories present in ``df``."""
        return cls._if_few(_count_categories(df)) or cls(
            materialize(build_code_table(df).drop("learner_count")), None
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> CategoryEncoder:
        """Restore an encoder from a stored :attr:`table`."""
        return cls._if_few(table) or cls(table, None)

    @classmethod
    def _if_few(cls, categories: DataFrame) -> CategoryEncoder | None:
        collected = categories.select("feature_name", "feature_value").take(
            _MAX_INLINE_CLASSES + 1
        )
        if len(collected) > _MAX_INLINE_CLASSES:
            return None
        vocabularies = {
            name: sorted(value for feature, value in collected if feature == name)
            for name in CATEGORICAL_FEATURES
        }
        rows = [
            (name, value, code)
            for name, values in vocabularies.items()
            for code, value in enumerate(values)
        ]
        table = create_local_df(
            categories.sparkSession,
            rows,
            "feature_name string, feature_value string, code int",
        )
        return cls(table, vocabularies)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``CODE_COLUMNS``. Unseen categories are encoded as null."""
        if self.listed is not None:
            return df.withColumns(
                {
                    CODE_COLUMNS[name]: _category_index(name, values)
                    for name, values in self.listed.items()
                }
            )
        for feature, column in CODE_COLUMNS.items():
            codes = self.table.filter(F.col("feature_name") == feature).selectExpr(
                "feature_value", f"code AS {column}"
            )
            keyed = df.withColumn("feature_value", _fill_missing_category(feature))
            df = lookup_join(keyed, codes, ["feature_value"], "left").drop(
                "feature_value"
            )
        return df


def _fill_missing_category(feature: str) -> Column:
    return F.coalesce(feature, F.lit(MISSING_VALUE)).alias(feature)


def _category_index(feature: str, categories: list[str]) -> Column:
    return (
        F.nullifzero(
            F.array_position(
                array_literal(categories, "string"), _fill_missing_category(feature)
            )
        )
        - 1
    )


def _count_categories(df: DataFrame) -> DataFrame:
    categories = df.select(*map(_fill_missing_category, CATEGORICAL_FEATURES))
    unpivoted = categories.unpivot(
        [], list(CATEGORICAL_FEATURES), "feature_name", "feature_value"
    )
    return unpivoted.groupBy("feature_name", "feature_value").agg(
        F.count("*").alias("learner_count")
    )
