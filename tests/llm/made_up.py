"""Small synthetic test corpora, including low-quality and toxic text."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.common.sizing import create_local_df

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es ou ing".split(),
    "bb": "sch ung ein ge ver keit lich ü ß ach be zu tz pf ö".split(),
    "cc": "ción ar ll mente ó í do que ue rr ñ as ci ta bo".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size words spans cut row rows copies kept node component bucket pool ticket best document".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c d",
    "é è 中 😀\x00x",
    "!!! ### 123",
    "x" * 70_000,
]


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` words in a synthetic language, with punctuation and line breaks."""
    rng = random.Random(f"{language} {seed}")
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).rstrip()


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text with one of three defects: excess symbols, all caps or a single repeated word."""
    words = split_words(generate_text(seed, num_words))
    variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        words[:1] * num_words,
    )
    return " ".join(variants[seed % 3])


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of id, text and any extra fields, plus columns that test for name collisions."""
    df = create_local_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
