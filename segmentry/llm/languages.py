"""Compression-based language identification.

A Zstandard raw-content dictionary is built from each language's training text. A document is compressed with every
dictionary and assigned the language that gives the smallest output, unless the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.common.batches import make_text_udf
from segmentry.llm.common.steps import select_id_and_text, select_typed_columns
from segmentry.operators.common.sampling import sample_per_group
from segmentry.operators.common.sizing import collect_bounded, materialize

UNDETERMINED = "und"
# With the default dictionary size, this caps the model sent to tasks at 64 MiB.
MAX_LANGUAGES = 512
_LETTER_PATTERN = r"\p{L}"
# Words are short, so four-byte matches must be allowed. The frame overhead is the same for every dictionary.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 18,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 2,
    "min_match": 4,
    "write_content_size": False,
}
# Compress in independent chunks, because a long text would soon match only itself rather than the dictionary.
_CHUNK_BYTES = 4096
# Softmax temperature: saving this many bytes makes a language e times as likely. Compressed sizes are too noisy to
# treat every bit as evidence.
_BYTES_PER_NAT = 2.0


@dataclass(frozen=True)
class LanguageModel:
    """The raw dictionary content for each language, ordered from most to least frequent language."""

    dictionaries: Mapping[str, bytes]

    def compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return the compressed size in bytes of each text (row) with each dictionary (column)."""
        normalised_texts = [
            memoryview(_normalise_text(text))
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
        sizes = np.zeros((len(normalised_texts), len(self.dictionaries)))
        for lang_index, content in enumerate(self.dictionaries.values()):
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compress = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            ).compress
            sizes[:, lang_index] = [
                sum(
                    len(compress(text[start : start + _CHUNK_BYTES]))
                    for start in range(0, len(text), _CHUNK_BYTES)
                )
                for text in normalised_texts
            ]
        return sizes

    def rank(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's best language, its margin as a fraction of the runner-up's size, and its probability."""
        sizes = self.compressed_sizes(texts)
        sorted_sizes = np.sort(sizes, axis=1)
        size_gaps = sorted_sizes - sorted_sizes[:, :1]
        return {
            "language": np.array(list(self.dictionaries), object)[sizes.argmin(axis=1)],
            "margin": (
                size_gaps[:, 1] / np.maximum(sorted_sizes[:, 1], 1)
                if sizes.shape[1] > 1
                else np.ones(len(sizes))
            ),
            "score": 1 / np.exp(-size_gaps / _BYTES_PER_NAT).sum(axis=1),
        }


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    sample_rows: int = 1000,
    dictionary_bytes: int = 2**17,
    seed: int = 0,
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from a sample of at most ``sample_rows`` of its texts.

    A dictionary holds the words with the highest document frequency in the sample, up to ``dictionary_bytes``. The most
    frequent come last, where back-references are cheapest. Rows with no language or no letters are ignored. Raises an
    error if there are more than ``MAX_LANGUAGES`` languages.
    """

    def build_dictionary(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        doc_freq: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                doc_freq.update(set(_normalise_text(text.as_py()).split()))
        content = b" ".join(
            [
                b"",
                *sorted(doc_freq, key=lambda word: (doc_freq[word], -len(word), word)),
                b"",
            ]
        )
        lang, num_rows = (part.as_py() for part in key)
        yield pa.record_batch(
            {
                "lang": [lang],
                "rows": [num_rows],
                "content": [content[-dictionary_bytes:]],
            }
        )

    typed_df = select_typed_columns(
        labelled_docs,
        "The labelled documents",
        doc_id="bigint",
        text="string",
        lang="string",
    )
    valid_df = typed_df.filter(F.col("text").rlike(_LETTER_PATTERN)).withColumn(
        "ticket", F.xxhash64("doc_id", "text")
    )
    grouped_sample = sample_per_group(
        valid_df, "lang", "ticket", sample_rows, seed
    ).groupBy("lang", "group_rows")
    model_df = materialize(
        grouped_sample.applyInArrow(
            build_dictionary, "lang string, rows bigint, content binary"
        )
    )
    languages = sorted(
        collect_bounded(model_df, "languages", MAX_LANGUAGES),
        key=lambda row: (-row["rows"], row["lang"]),
    )
    return LanguageModel({row["lang"]: bytes(row["content"]) for row in languages})


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_margin: float = 0.02
) -> DataFrame:
    """Identify the language of each document in ``docs`` from its full text alone, without a shuffle.

    Returns one row per input row: ``doc_id``; ``best_language``, with ties broken by frequency in the training data;
    ``margin``, the fraction of the runner-up's compressed size that it saves; ``score``, its probability; ``rejected``,
    true if the margin is below ``min_margin``; and ``language``, which is ``und`` if rejected, else ``best_language``.

    If a text is null or has no letters, or the model has no languages, the row is rejected with ``und`` in both
    language columns and a margin and score of 0. Ids are passed through, so they may be null or duplicated. Other
    columns are ignored, and empty input gives an empty result. Texts are never truncated and are compressed once per
    language.
    """
    texts_df = select_id_and_text(docs)
    undetermined = F.expr(
        f"named_struct('language', '{UNDETERMINED}', 'margin', 0D, 'score', 0D)"
    )
    if model.dictionaries:
        rank_udf = make_text_udf(
            model.rank, "language string, margin double, score double"
        )
        prediction = F.when(
            F.col("text").rlike(_LETTER_PATTERN), rank_udf("text")
        ).otherwise(undetermined)
    else:
        prediction = undetermined
    is_rejected = (F.col("best.margin") < min_margin) | (F.col("best.score") == 0)
    return texts_df.select("doc_id", prediction.alias("best")).select(
        "doc_id",
        F.when(is_rejected, UNDETERMINED)
        .otherwise(F.col("best.language"))
        .alias("language"),
        F.col("best.language").alias("best_language"),
        "best.margin",
        "best.score",
        is_rejected.alias("rejected"),
    )


def _normalise_text(text: bytes | None) -> bytes:
    """Lowercase the text and pad it with spaces to match how words are stored in a dictionary."""
    return f" {(text or b'').decode(errors='replace').lower()} ".encode()
