"""A quality classifier trained on graded ratings, using ordinal regression on hashed text features.

The model is fitted on an executor from a bounded sample of rated documents, so the driver holds only its parameters.
Scoring a corpus then takes a single pass with no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmentry.llm.common.arrays import to_list_array, counts_to_bounds
from segmentry.llm.common.batches import release_memory, make_text_udf
from segmentry.llm.common.steps import select_id_and_text, select_typed_columns
from segmentry.llm.quality.features import hashed_features
from segmentry.llm.quality.ordinal import OrdinalModel, fit_ordinal, is_learnable
from segmentry.operators.common.sampling import draw
from segmentry.operators.common.sizing import as_lookup, materialize

log = logging.getLogger(__name__)

_FIT_RESULT_SCHEMA = (
    "ratings bigint, grades array<double>, thresholds array<double>, features array<bigint>, weights array<double>, "
    "shares array<double>"
)


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    sample_rows: int = 6000,
    penalty: float = 0.01,
    seed: int = 0,
) -> OrdinalModel | None:
    """Fit the model on at most ``sample_rows`` rated documents, sampled by a hash of their id.

    ``ratings`` has ``doc_id`` and a ``grade`` on a small ordinal scale, where higher is better. Each document's lowest
    grade is used. Null grades, null ids and ratings of unknown documents are ignored. Rows that share an id are
    deduplicated into one training example. If the ratings are too few or too uniform to predict held-out ones, this
    logs a warning and returns None, in which case grading keeps all rows.
    """
    rows = select_id_and_text(docs)
    valid_ratings = select_typed_columns(
        ratings, "The ratings", doc_id="bigint", grade="double"
    ).dropna()
    rated = (
        valid_ratings.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(rows.select("doc_id").distinct(), "doc_id")
    )
    sampled = rows.join(
        as_lookup(draw(materialize(rated), "doc_id", sample_rows, seed)), "doc_id"
    )
    texts = sampled.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))

    featurize = make_text_udf(
        _extract_features, "numbers array<int>, values array<float>"
    )
    train_df = texts.select(
        "doc_id", "grade", featurize("text").alias("sparse")
    ).select("doc_id", "grade", "sparse.*")
    schema = StructType.fromDDL(_FIT_RESULT_SCHEMA)
    fitted = (
        train_df.repartition(1)
        .mapInArrow(lambda batches: _fit_partition(batches, penalty, schema), schema)
        .toArrow()
    )
    if fitted["weights"].null_count == len(fitted):
        num_ratings = sum(fitted["ratings"].to_pylist())
        log.warning(
            "%d ratings teach nothing about other documents, so every document is kept.",
            num_ratings,
        )
        return None
    return OrdinalModel(
        **{
            name: pc.list_flatten(fitted[name]).to_numpy().copy()
            for name in schema.names[1:]
        }
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float | None = None,
) -> DataFrame:
    """Predict the grade of each document from its full text.

    Returns one row per input row: ``doc_id``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and
    ``kept``, which is true if that probability is at least ``min_probability``. The default threshold is the smaller of
    0.5 and the fraction of training ratings at or above ``min_grade``, so a low prior alone never drops a document.

    A text with no words is graded from the model's thresholds alone. Without a model, both scores are null and every
    row is kept. Ids are passed through, so they may be null or duplicated. Other columns are ignored, and empty input
    gives an empty result. Each text is processed by a single task, which needs about 20 times its size in memory.
    """
    prediction = _predict_grade(model, min_grade, min_probability)
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def filter_by_grade(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`grade_documents` keeps, with all their columns."""
    return docs.where(_predict_grade(model, min_grade, min_probability)["kept"])


def _extract_features(texts: pa.Array) -> dict[str, pa.Array]:
    bounds, feature_ids, values = hashed_features(texts)
    return {
        "numbers": to_list_array(feature_ids, bounds),
        "values": to_list_array(values, bounds),
    }


def _fit_partition(
    partition: Iterator[pa.RecordBatch], penalty: float, schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the rating count and, if learnable, the model parameters. Yield nothing for empty input."""
    if batches := list(partition):
        row = _fit_parameters(pa.Table.from_batches(batches).sort_by("doc_id"), penalty)
        batches.clear()
        release_memory()
        yield pa.RecordBatch.from_pylist([row], to_arrow_schema(schema))


def _fit_parameters(sample: pa.Table, penalty: float) -> dict[str, object]:
    bounds = counts_to_bounds(pc.list_value_length(sample["numbers"]).to_numpy())
    grades = sample["grade"].to_numpy()
    feature_ids, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("numbers", "values")
    )
    if not is_learnable(bounds, feature_ids, values, grades, penalty):
        return {"ratings": len(grades)}
    return {
        "ratings": len(grades),
        **vars(fit_ordinal(bounds, feature_ids, values, grades, penalty)),
    }


def _predict_grade(
    model: OrdinalModel | None, min_grade: float, min_probability: float | None
) -> Column:
    fields = "expected_grade double, tail_probability double, kept boolean"
    if model is None:
        return F.struct(F.lit(None), F.lit(None), F.lit(True)).cast(f"struct<{fields}>")

    grade_index = np.searchsorted(model.grades, min_grade)
    if min_probability is None:
        min_probability = min([0.5, *model.shares[grade_index : grade_index + 1]])

    def predict(texts: pa.Array) -> dict[str, np.ndarray]:
        tail_probs = np.pad(model.tails(*hashed_features(texts)), ((0, 0), (0, 1)))
        tail_prob = tail_probs[:, grade_index]
        expected_grade = -np.diff(tail_probs) @ model.grades
        return {
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "kept": tail_prob >= min_probability,
        }

    return make_text_udf(predict, fields)(F.col("text").cast("string"))
