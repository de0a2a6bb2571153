"""The licence index: a table of templates and a table of positional postings for their rarest keywords."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.literals import array_literal
from segmentry.llm.licenses.templates import LicenseTemplate
from segmentry.operators.common.sizing import as_lookup, create_local_df

_TERMS_TYPE = "array<struct<word string, offset int, share double>>"
_TEMPLATES_SCHEMA = f"template int, label string, exact boolean, terms {_TERMS_TYPE}, phrases array<string>"
_POSTINGS_SCHEMA = f"word string, template int, offset int, length int, band int, rarer {_TERMS_TYPE}, commoner {_TERMS_TYPE}"


@dataclass(frozen=True)
class LicenseIndex:
    """A positional inverted index of licence templates.

    ``templates`` holds each template's words with their normalised IDF weight (``share``), and its key phrases.

    ``postings`` holds the ``offset`` of each of the ``rare_words`` in a template, that template's ``length`` and
    position tolerance (``band``), and its ``rarer`` and ``commoner`` postings. A match extends at most ``reach`` words
    from any of its words.
    """

    templates: DataFrame
    postings: DataFrame
    rare_words: list[str]
    reach: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        templates: Sequence[LicenseTemplate],
        num_rare_words: int,
        slack: int,
    ) -> LicenseIndex:
        """Index each template by the ``num_rare_words`` keywords with the lowest document frequency in ``docs.words``.

        A match is anchored on the rarest of these words that it contains. It must contain most of them, or all for an
        exact template, so only the rarer half (or just the rarest, if exact) needs to be looked up.
        """
        idf = compute_idf(
            docs, sorted({word for template in templates for word in template.words})
        )
        template_rows, postings = [], []
        for template_id, template in enumerate(templates):
            terms, phrases = _build_terms(template.words, idf), template.key_phrases
            template_rows.append(
                (
                    template_id,
                    template.label,
                    template.exact,
                    terms,
                    [f" {' '.join(p)} " for p in phrases],
                )
            )
            key_terms = (
                term for term in terms if any(term[0] in phrase for phrase in phrases)
            )
            rare_terms = sorted(key_terms, key=lambda term: -term[2])[:num_rare_words]
            band = 0 if template.exact else slack + math.isqrt(len(terms))
            for rank, (word, offset, _) in enumerate(
                rare_terms[: 1 if template.exact else math.ceil(len(rare_terms) / 2)]
            ):
                postings.append(
                    (
                        word,
                        template_id,
                        offset,
                        len(terms),
                        band,
                        rare_terms[:rank],
                        rare_terms[rank + 1 :],
                    )
                )
        return cls(
            as_lookup(
                create_local_df(docs.sparkSession, template_rows, _TEMPLATES_SCHEMA)
            ),
            as_lookup(create_local_df(docs.sparkSession, postings, _POSTINGS_SCHEMA)),
            sorted({word for word, *_ in postings}),
            max(length + band for _, _, _, length, band, *_ in postings),
        )


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency (IDF) of each vocabulary word over the ``words`` column."""
    # Append an empty-string sentinel to every document to get the total document count in the same pass.
    doc_terms = F.array_append(
        F.array_intersect("words", array_literal(vocabulary, "string")), ""
    )
    doc_freq = dict(
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freq.get("", 0)) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def _build_terms(
    words: Sequence[str], idf: Mapping[str, float]
) -> list[tuple[str, int, float]]:
    total_idf = sum(map(idf.get, words))
    return [(word, offset, idf[word] / total_idf) for offset, word in enumerate(words)]
