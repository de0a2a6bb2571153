"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame functions.

Each source gets a word budget, which is first filled with as many full epochs as fit. For the remainder, each document
gets an exponentially distributed key divided by its quality weight, and documents are selected in ascending key order
until their running total meets the budget. This is weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Running totals are computed over range partitions, so a source of any size is spread across many tasks. Texts are read
once and never shuffled, and there is no limit on the number of sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.errors import InvalidOptionError
from segmentry.llm.common.words import WORD_PATTERN
from segmentry.operators.common.joins import lookup_join
from segmentry.operators.common.ordering import with_prefix_sums
from segmentry.operators.common.sizing import as_lookup, materialize, create_local_df
from segmentry.sources.files import require_columns

# Characters that are rare in prose but common in spam and markup.
_NOISE_PATTERN = r"[#*$%&|<>!]"
_MIN_QUALITY = 1e-9


def prose_quality(text: Column) -> Column:
    """Return a cheap quality weight: 1 for plain prose, 0.5 if one byte in 50 is a noise character, and lower with more."""
    noise_ratio = F.try_divide(
        F.regexp_count(text, F.lit(_NOISE_PATTERN)), F.octet_length(text)
    )
    return 1 / (1 + 50 * F.zeroifnull(noise_ratio))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    budget_ratio: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs``, which needs ``doc_id``, ``source`` and ``text`` columns.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence assigned round-robin
    to the sources in code point order. The budget, ``budget_ratio`` times the total word count, is split by weight.
    Each target is capped at ``max_epochs`` times its source's word count, and the excess is redistributed by weight.

    Returns one row per input row: ``doc_id``, ``source``, ``text_hash``, ``size`` (word count), ``source_size``,
    ``target``, ``copies`` and ``taken`` (words sampled, including repeats). Documents are never split, so a source misses
    its target by at most half a document. Sampling keys are hash-based, so results are deterministic under any partitioning.

    A null source is a separate source that sorts last. A null id is treated as a regular id. A text with no words has
    size 0 and is sampled normally. Rows with a null, NaN or non-positive quality are sampled last. Rows with the same
    id, source and text all count towards the totals and are sampled as a unit. Empty input gives an empty plan, and extra
    columns are only used by ``quality``. Texts of any length are only counted and hashed, in the task that reads them.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_ratio < 0
        or max_epochs <= 0
    ):
        raise InvalidOptionError(
            "A mix needs weights and a budget of at least 0, and a positive number of epochs."
        )
    require_columns(
        docs.columns, ["doc_id", "source", "text"], "The table of documents"
    )

    keyed_docs = materialize(
        _compute_sampling_keys(docs, F.lit(1.0) if quality is None else quality, seed)
    )
    source_sizes = keyed_docs.groupBy("source_key").agg(
        F.sum("words").alias("source_size"), F.lit(1).alias("one")
    )
    sources = with_prefix_sums(
        source_sizes,
        ["source_key"],
        {"source_no": "one", "source_start": "source_size"},
    )
    targets = _with_targets(_with_weights(sources, weights), budget_ratio, max_epochs)

    doc_offsets = with_prefix_sums(
        keyed_docs, ["source_key", "draw", "doc_id", "text_hash"], {"start": "words"}
    )
    docs_with_targets = lookup_join(
        doc_offsets,
        targets.select("source_key", "source_size", "source_start", "target"),
        ["source_key"],
    )
    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    midpoint = F.col("start") - F.col("source_start") + F.col("words") / 2
    copies = full_epochs + (
        midpoint < F.col("target") - full_epochs * F.col("source_size")
    ).cast("bigint")
    return docs_with_targets.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        "doc_id",
        "source",
        "text_hash",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, with all its columns, as many times as the plan from :func:`plan_mix` specifies."""
    keyed_docs = docs.select(
        F.struct(*_document_key_columns()).alias("identity"), F.struct("*").alias("row")
    )
    copy_counts = plan.filter("copies > 0").select(
        F.struct("doc_id", "source", "text_hash").alias("identity"), "copies"
    )
    sampled_docs = keyed_docs.join(as_lookup(copy_counts.distinct()), "identity")
    return sampled_docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _source_key() -> Column:
    """Return a non-null key that preserves the sort order of ``source``, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _compute_sampling_keys(docs: DataFrame, quality: Column, seed: int) -> DataFrame:
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
        "bigint"
    )
    weight = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    doc_stats = docs.select(
        *_document_key_columns(), word_count.alias("size"), weight.alias("quality")
    )
    distinct_docs = doc_stats.groupBy("doc_id", "source", "text_hash", "size").agg(
        F.count("*").alias("rows"), F.max("quality").alias("quality")
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 12) + 0.5
    ) / float(1 << 52)
    return distinct_docs.withColumns(
        {
            "source_key": _source_key(),
            "words": F.expr("size * rows"),
            "draw": -F.log(uniform) / F.col("quality"),
        }
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_df(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        keyed_weights = weights_df.select(_source_key().alias("source_key"), "weight")
        return sources.join(keyed_weights, "source_key", "left").fillna({"weight": 0.0})
    weight_array = F.lit([float(weight) for weight in weights])
    return sources.withColumn(
        "weight", F.get(weight_array, (F.col("source_no") % len(weights)).cast("int"))
    )


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps, using non-iterative water-filling.

    Sources reach their caps in ascending order of cap / weight. Capping each prefix of that order gives a candidate
    number of words per unit of weight for the remaining sources, and the true fill level is the largest candidate.
    """
    cap = F.col("source_size") * float(max_epochs)
    sources_with_caps = materialize(
        sources.withColumns({"cap": cap, "full_at": F.try_divide(cap, "weight")})
    )
    total_words, total_weight = sources_with_caps.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    cumulative_caps = with_prefix_sums(
        sources_with_caps.filter("weight > 0"),
        ["full_at", "source_key"],
        {"capped_words": "cap", "capped_weight": "weight"},
    )
    remaining_per_weight = F.try_divide(
        budget_ratio * total_words - F.col("capped_words"),
        total_weight - F.col("capped_weight"),
    )
    fill_level = cumulative_caps.agg(F.zeroifnull(F.max(remaining_per_weight))).first()[
        0
    ]
    return sources_with_caps.withColumn(
        "target", F.least("cap", F.col("weight") * fill_level)
    )
