"""Strict RFC 4180 expressions for CSV stored in a string column.

``from_csv`` requires one column order for all rows and silently repairs malformed quoting. Each uploaded file
has its own header, and malformed lines must be detected, so these expressions operate on the raw text.
All quantifiers are possessive, which keeps matching linear in the length of the line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_WELL_QUOTED_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = r"\A\ufeff"


def split_lines(text: Column) -> Column:
    """Split file contents into lines on LF or CRLF, even inside quotes."""
    return F.split(text, _LINE_END)


def parse_header(text: Column) -> Column:
    """Parse the column names from a file's first line, or return an empty array if its quoting is malformed."""
    first_line = F.regexp_replace(F.split(text, _LINE_END, 2)[0], _BYTE_ORDER_MARK, "")
    return F.coalesce(F.transform(split_fields(first_line), field_value), F.array())


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_QUOTED_LINE), quoted_fields
    )


def field_value(field: Column) -> Column:
    """Return the unquoted value of a field, or null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def join_fields(values: Iterable[Column]) -> Column:
    """Join values into one CSV line, quoting where needed. Nulls become empty fields."""

    def escape_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(
            F.coalesce(text, F.lit(""))
        )

    return F.concat_ws(",", *(escape_field(value.cast("string")) for value in values))


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast the text to ``data_type`` if it fully matches ``pattern``, otherwise return null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
