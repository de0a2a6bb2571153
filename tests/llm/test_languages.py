"""Test language identification accuracy on held-out texts."""

import zlib
from collections import Counter
from functools import partial

import pytest
import zstandard
from pyspark.sql import functions as F

from segmentry.llm import languages, queries
from segmentry.llm.languages import identify_languages, fit_language_model
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    to_multiset,
    documents,
    generate_text,
)


def test_classifies_held_out_texts_and_handles_edge_cases_and_low_margins(spark):
    train_rows = [
        (n, generate_text(n, 150, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    invalid_rows = [(None, None, "aa"), (1, "123", "digits"), (2, "text", None)]
    model = fit_language_model(
        documents(spark, train_rows + train_rows[:3] + invalid_rows, "lang string"),
        sample_rows=15,
    )
    assert list(model.dictionaries) == ["aa", "bb", "cc"]

    clear_cases = [
        (generate_text(-n, 20 + 90 * n, language), language)
        for language in SYLLABLES
        for n in range(1, 20)
    ]
    clear_cases += [
        (generate_text(-1, 60, "cc").upper(), "cc"),
        (f"{generate_text(-1, 900, 'aa')} {generate_text(-1, 200_000, 'bb')}", "bb"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Ни один словарь не знает этих слов",
        *(text for text, _ in clear_cases),
    ]
    rows = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.language for row in rows[-len(clear_cases) :]] == [
        language for _, language in clear_cases
    ]
    assert [row.doc_id for row in rows if row.best_language == "und"] == [0, 1, 2, 6]
    unknown_row = rows[len(EDGE_CASE_TEXTS)]
    assert (
        unknown_row.rejected
        and unknown_row.language == "und"
        and unknown_row.best_language in SYLLABLES
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_matches_brute_force_compression_and_breaks_ties_by_frequency(spark):
    train_rows = [
        (n, generate_text(n, 99, language), language)
        for language in SYLLABLES
        for n in range(9)
    ]
    relabeled_rows = [(n, text, "twin") for n, text, _ in train_rows[:9]] * 2
    model = fit_language_model(
        documents(spark, train_rows + relabeled_rows, "lang string")
    )

    def compressed_size(text: str, language: str) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            model.dictionaries[language], zstandard.DICT_TYPE_RAWCONTENT
        )
        parameters = zstandard.ZstdCompressionParameters(
            **languages._COMPRESSION_PARAMS
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        return len(compressor.compress(f" {text} ".encode()))

    texts = [
        f"{generate_text(-n, n, 'aa')} {generate_text(-n, 30 - n, 'cc')}"
        for n in range(1, 30)
    ]
    rows = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows, strict=True):
        best, second, *_ = sorted(
            ["twin", "aa", "bb", "cc"], key=partial(compressed_size, text)
        )
        assert (row.best_language, row.margin) == (
            best,
            pytest.approx(
                1 - compressed_size(text, best) / compressed_size(text, second)
            ),
        )
    assert {row.best_language for row in rows} >= {"twin", "cc"}


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang string")
    model = fit_language_model(empty_df)
    predictions_df = identify_languages(documents(spark, [(None, "text")] * 2), model)
    assert to_multiset(predictions_df, "language", "score") == Counter(
        [("und", 0.0)] * 2
    )
    assert identify_languages(empty_df, model).count() == 0


def test_sample_corpus_is_classified_accurately_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = queries.read_table(spark, medium_dir, "documents")
    predictions_df = queries.document_languages(spark, medium_dir)
    rows = predictions_df.join(docs, "doc_id").toPandas()
    assert rows["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows["doc_id"]
    ]
    assert (rows["lang"] == rows["lang_pred"])[rows["held_out"]].mean() > 0.97

    masked_df = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 5 = 0, 'hidden', lang)")
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.document_languages(spark, str(tmp_path))) == to_multiset(
        predictions_df
    )
