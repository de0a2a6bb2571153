"""End-to-end pipeline tests on synthetic cases, checking that each stage's output feeds the next."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from segmentry.llm import queries
from segmentry.operators.common.sizing import create_local_df
from segmentry.session import SMALL_ARROW_BATCH_CONFIG
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    replace_random_words,
    generate_low_quality_text,
    generate_text,
    split_words,
)
from tests.stopping import losing_executors


def write_corpus(spark, base_dir, texts, labels):
    rows = [
        (doc_id, text, [None, "a", "b"][i % 3])
        for i, (doc_id, text) in enumerate(texts)
    ]
    docs_df = documents(spark, rows, "source string").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{base_dir}/documents.parquet")
    create_local_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{base_dir}/labels.parquet")
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def test_removes_bad_and_duplicate_content_and_keeps_clean_documents(spark, tmp_path):
    def make_text(n: int) -> str:
        return {
            0: generate_low_quality_text(n, 90),
            1: f"{generate_text(n, 90)} you nitwit, you dolt",
        }.get(n % 4, generate_text(n, 90))

    passage = generate_text("passage", 60)
    duplicates = {
        900: make_text(2),
        901: replace_random_words(make_text(3), 1, 1),
        902: f"{make_text(-1)} {passage}",
        903: f"{passage}\n{make_text(-2)}",
    }
    texts = {n: make_text(n) for n in range(240)} | duplicates
    labels = [(n, int(n % 4 > 0), int(n % 4 == 1)) for n in range(200)]
    docs_df = write_corpus(spark, tmp_path, [*texts.items(), (6, make_text(6))], labels)

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    clean_df, deduped_df, trimmed_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert {
        stage_df.schema.simpleString()
        for stage_df in (clean_df, deduped_df, trimmed_df, mixed_df)
    } == {docs_df.schema.simpleString()}
    clean_ids = [n for n in range(240) if n % 4 > 1]
    assert to_multiset(clean_df, "doc_id") == Counter(
        (n,) for n in [*clean_ids, 6, *duplicates]
    )
    assert to_multiset(deduped_df, "doc_id") == Counter(
        (n,) for n in [*clean_ids, 902, 903]
    )
    expected_texts = {n: texts[n] for n in [*clean_ids, 902]} | {903: make_text(-2)}
    assert to_multiset(trimmed_df, "doc_id", "text", "n_chars") == Counter(
        (n, text, len(text)) for n, text in expected_texts.items()
    )
    word_count = sum(len(split_words(text)) for text in expected_texts.values())
    assert sum(
        len(split_words(row.text)) for row in mixed_df.collect()
    ) == pytest.approx(1.5 * word_count, rel=0.02)
    copy_counts_df = packed_df.groupBy("doc_id").agg(
        F.sum("length") / F.max("doc_tokens")
    )
    assert to_multiset(copy_counts_df) == to_multiset(
        mixed_df.groupBy("doc_id").count()
    )


def test_handles_fitted_model_long_texts_and_edge_cases_without_changing_session_config(
    spark, tmp_path, request
):
    for key, value in SMALL_ARROW_BATCH_CONFIG.items():
        spark.conf.unset(key)
        request.addfinalizer(partial(spark.conf.set, key, value))
    long_text = generate_text("book", 200_000)
    texts = [
        (n, generate_low_quality_text(n, 90) if n % 4 == 0 else generate_text(n, 90))
        for n in range(100)
    ]
    texts += [
        (500, long_text),
        (501, replace_random_words(long_text, 1, 50)),
        (502, f"{long_text[:900]} {generate_text(-1, 400)}"),
        (None, generate_text(-2, 90)),
    ]
    write_corpus(
        spark,
        tmp_path,
        texts + list(enumerate(EDGE_CASE_TEXTS, 600)),
        [(n, int(n % 4 > 0), 0) for n in range(100)],
    )

    original_conf = spark.conf.getAll
    input_dir = str(tmp_path)
    packed_df = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")
    trimmed_texts = dict(
        spark.read.parquet(f"{tmp_path}/out/substring_dedup.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        trimmed_texts[500] == long_text
        and 501 not in trimmed_texts
        and len(split_words(trimmed_texts[502])) in (400, 401)
        and None in trimmed_texts
    )
    token_counts = (
        packed_df.filter("doc_id = 500 AND copy = 0")
        .agg(F.sum("length"), F.max("doc_tokens"))
        .first()
    )
    assert token_counts[0] == token_counts[1] > 200_000
    size_cols = {
        queries.quality_rules: "n_words",
        queries.license_scan: "n_words",
        queries.source_mix: "size",
    }
    for query, size_col in size_cols.items():
        assert (
            query(spark, input_dir).filter("doc_id = 500").first()[size_col] == 200_000
        )
    docs_df = queries.read_table(spark, input_dir, "documents")
    standalone_df = corpus_pipeline.keep_clean_documents(spark, docs_df, input_dir)
    assert to_multiset(standalone_df) == to_multiset(
        spark.read.parquet(f"{tmp_path}/out/quality_classifier.parquet")
    )
    assert spark.conf.getAll == original_conf


def test_both_dedup_stages_tolerate_shuffle_file_loss_between_steps(spark, tmp_path):
    texts = [
        (
            n,
            f"{replace_random_words(generate_text(n // 2, 200), n, 1)} {generate_text('passage', 20)}",
        )
        for n in range(20)
    ]
    docs_df = write_corpus(spark, tmp_path, texts, [])
    with losing_executors(spark):
        deduped_df = corpus_pipeline.keep_one_of_near_copies(
            spark, docs_df, str(tmp_path)
        ).checkpoint()
        trimmed_rows = corpus_pipeline.cut_copied_passages(
            spark, deduped_df, str(tmp_path)
        ).collect()
    assert {row.doc_id: len(split_words(row.text)) for row in trimmed_rows} == {
        0: 220
    } | dict.fromkeys(range(2, 20, 2), 200)


@pytest.mark.parametrize(
    "texts",
    [[], [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, "one")]],
    ids=["empty", "odd"],
)
def test_empty_and_edge_case_tables_pass_through(spark, tmp_path, texts):
    write_corpus(spark, tmp_path, texts, [])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").isEmpty() == (
        not texts
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out/substring_dedup.parquet"), "doc_id", "text"
    ) == Counter(texts)
