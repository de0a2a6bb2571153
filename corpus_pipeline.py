"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage consumes the previous stage's output, and all but the last preserve the document schema. Each result is
written to Parquet and read back, so losing an executor recomputes at most part of one stage.

All stages tolerate nulls, duplicate rows, extra columns and empty input; each operator documents how it handles them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.common.steps import materialize_in_small_batches
from segmentry.llm.mixing import apply_mix
from segmentry.llm.near_duplicates.join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from segmentry.llm.quality.classifier import fit_grader, filter_by_grade
from segmentry.llm.queries import (
    CLEAN_GRADE,
    build_packed_pieces,
    labels_to_ratings,
    read_table,
    plan_training_mix,
)
from segmentry.llm.substrings.doubling import remove_duplicate_passages
from segmentry.session import (
    SMALL_ARROW_BATCH_CONFIG,
    build_session,
    temporary_defaults,
)
from segmentry.sources.files import write_parquet
from segmentry.sources.folders import job_folder


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit the quality classifier on the labels in ``sf_dir`` and drop documents classified as junk or toxic."""
    model = fit_grader(docs, labels_to_ratings(read_table(spark, sf_dir, "labels")))
    return materialize_in_small_batches(filter_by_grade(docs, model, CLEAN_GRADE))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact or near duplicates."""
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def cut_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and drop documents that lose all their words."""
    deduplicated = remove_duplicate_passages(docs, window=13, longest=13)
    document = F.col("document")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("document.text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    remaining = deduplicated.filter("n_removed = 0 OR n_removed < n_words").select(
        document.alias("kept")
    )
    return materialize_in_small_batches(remaining.select("kept.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix, emitting zero, one or two rows for each."""
    return apply_mix(docs, plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into training sequence pieces. Second copies go to later training steps."""
    return materialize_in_small_batches(build_packed_pieces(docs))


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_copied_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each writes ``<name>.parquet`` to ``output_dir``.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    job_dir = job_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    with temporary_defaults(spark, SMALL_ARROW_BATCH_CONFIG):
        for name, stage in STAGES:
            docs = write_parquet(stage(spark, docs, sf_dir), job_dir, f"{name}.parquet")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where each stage writes its result")
    arguments = parser.parse_args()
    print(
        run(
            build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir
        ).count(),
        "pieces written.",
    )
