"""Queries that run each corpus operator on the full tables of a data directory, using production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding). The results are summaries that are easy to compare between runs; the
operators themselves return the texts, spans and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.errors import MissingInputError
from segmentry.llm.common.steps import materialize_in_small_batches
from segmentry.llm.common.words import words_sha256
from segmentry.llm.languages import identify_languages, fit_language_model
from segmentry.llm.licenses.scan import scan_licenses
from segmentry.llm.mixing import plan_mix, prose_quality
from segmentry.llm.near_duplicates.join import find_near_duplicate_groups
from segmentry.llm.neighbours.index import build_index
from segmentry.llm.neighbours.search import nearest_neighbours
from segmentry.llm.packing.sequences import pack_documents
from segmentry.llm.quality.classifier import fit_grader, grade_documents
from segmentry.llm.quality.rules import (
    apply_rules,
    fit_anomaly_rule,
    compute_rule_statistics,
)
from segmentry.llm.substrings.doubling import remove_duplicate_passages
from segmentry.sources import folders

CLEAN_GRADE = 2
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    path = f"{data_dir}/{name}.parquet"
    if not folders.exists(spark, path):
        raise MissingInputError(f"Table '{name}' is missing: there is no {path}.")
    return spark.read.parquet(path)


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Convert labels to grades from 0 to ``CLEAN_GRADE``: one point for good quality and one for being non-toxic."""
    return labels.selectExpr("doc_id", "int(quality > 0) + int(toxic = 0) AS grade")


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus word count, with at most two epochs per source, prioritising plain prose."""
    return plan_mix(
        docs,
        SOURCE_WEIGHTS,
        budget_ratio=1.5,
        max_epochs=2,
        quality=prose_quality(F.col("text")),
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens and checksum each piece.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise MissingInputError(
            f"Name the folder that holds {TOKENIZER}, or set TOKENIZER_DIR."
        )
    return pack_documents(docs, os.path.join(resolved_dir, TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes both the fixed rules and the isolation forest."""
    statistics = compute_rule_statistics(read_table(spark, data_dir, "documents"))
    return apply_rules(
        statistics, fit_anomaly_rule(statistics, read_table(spark, data_dir, "labels"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, with its source's size and target."""
    plan = plan_training_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, best score, and the count and position range of its exact matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    exact_matches = F.filter("matches", lambda match: match["exact"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("bigint").alias("n_base"),
        F.array_min(exact_matches["start"]).alias("first_word"),
        F.array_max(exact_matches["start"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_grader(docs, labels_to_ratings(read_table(spark, data_dir, "labels")))
    return materialize_in_small_batches(grade_documents(docs, model, CLEAN_GRADE))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product among all embeddings, using every 20th one as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative that is kept."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return materialize_in_small_batches(
        build_packed_pieces(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split, and flag low-margin predictions."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 5 <=> 0")
    return materialize_in_small_batches(
        identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
    )


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams found in earlier documents, and return each document's removed word count and remainder hash."""
    deduplicated = remove_duplicate_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    text_hash = words_sha256(F.col("document.text")).alias("kept_sha256")
    return materialize_in_small_batches(
        deduplicated.select(
            "document.doc_id", "n_words", "n_removed", text_hash, "longest_repeat"
        )
    )
