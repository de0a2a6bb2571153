"""Licence tokenization: lowercase ASCII letters, then split on ASCII control characters, spaces and punctuation."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# List characters individually: Java's regex engine uses a lookup table for them, twice as fast as testing ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_template(text: str) -> list[str]:
    """Split a template's text into words."""
    return re.findall(_WORD_PATTERN, text.translate(_ASCII_LOWERCASE_TABLE))


def tokenize_column(text: Column) -> Column:
    """Split each text into words; null gives an empty array. ``lower`` is faster but only correct for ASCII text."""
    translated = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(translated)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
