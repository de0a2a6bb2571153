"""Parallel CSV parser that reads fields as strings and applies the same rules to every file.

A quote opens a quoted value only at the start of a field; anywhere else it is a literal. Inside quotes, a doubled quote
is an escaped quote, and commas and line breaks are literals. Outside quotes, any mix of LF, CRLF and CR terminates
records. These rules match Python's ``csv`` module. Spark's built-in reader silently pads or truncates ragged rows, and
supports multiline values only by reading each file in a single task.

Files are split at LF. With multiline values, a task cannot know whether its input split starts inside quotes. However,
each line either *sets* the quote state, *flips* it or leaves it unchanged. These transitions compose, so each split
computes its net transition, a prefix scan over one row per split gives each split's initial state, and the state of
every line is derived from that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from segmentry.errors import InvalidDataError, SchemaError
from segmentry.operators.common.sizing import as_lookup, materialize

# All quantifiers are possessive, which keeps matching linear-time and avoids stack overflows.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r]*+'
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD}[,\r])*+"{_QUOTED_TEXT}\z'
_QUOTED_AND_REST = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
_SPLIT = ("file", "block")
_LINE = ("block", "number")


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, Column]]:
    """Parse a CSV file or directory, returning the data records and a mapping from header name to string column.

    Blank lines and repeated headers are skipped, and the first occurrence of a duplicate column name is used. Unclosed
    quotes, records whose field count differs from the header, and files with mismatched headers raise an error.
    Unless there are multiline values, validation takes a single scan, and no records are shuffled or materialized.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("text"),
    )
    records = _split_records(lines)
    if (summary := _summarize_records(records)).open_file:
        records = _split_records(materialize(_merge_multiline_records(lines)))
        summary = _summarize_records(records)
    _require_well_formed(records, summary, path)

    values = [
        _unquote_field(F.get("fields", index))
        for index in range(len(summary.names or ()))
    ]
    if not values:
        return records, {}
    is_header = (values[0] == summary.names[0]) & (
        F.array(*values) == F.lit(summary.names)
    )
    return records.filter(~is_header), dict(
        reversed(list(zip(summary.names, values, strict=True)))
    )


def _ends_in_quotes(text: Column) -> Column:
    """Check whether ``text`` ends inside a quoted value, assuming it starts at a record boundary."""
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES)


def _unquote_field(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, _QUOTED_AND_REST, group) for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def _split_records(lines: DataFrame) -> DataFrame:
    """Return one row per non-blank ``record``, with its index in the line (``part``) and still-quoted ``fields``."""

    def tokenize(text: Column, pattern: str, separator: str) -> Column:
        return F.regexp_extract_all(
            F.concat(text, F.lit(separator)), F.lit(f"({pattern}){separator}"), 1
        )

    text = F.rtrim("text", F.lit("\r"))
    record = F.col("record")
    is_open = F.col("is_open")
    parts = F.when(
        text.contains("\r") & ~is_open, tokenize(text, f"{_FIELD}(?:,{_FIELD})*+", "\r")
    )
    fields = F.when(
        record.contains('"') & ~is_open, tokenize(record, _FIELD, ",")
    ).otherwise(F.split(record, ","))
    return (
        lines.withColumn("is_open", _ends_in_quotes(F.col("text")))
        .select(
            "file",
            *_LINE,
            "is_open",
            F.posexplode(parts.otherwise(F.array(text))).alias("part", "record"),
        )
        .filter(F.btrim(record, F.lit(" \t")) != "")
        .withColumn("fields", fields)
    )


def _summarize_records(records: DataFrame) -> Row:
    """Return the min and max header, plus one file with an unclosed quote and one with ragged rows, if any."""
    file_stats = records.groupBy("file").agg(
        F.transform(F.min_by("fields", F.struct(*_LINE, "part")), _unquote_field).alias(
            "names"
        ),
        F.collect_set(F.size("fields")).alias("widths"),
        F.bool_or("is_open").alias("is_open"),
    )
    return file_stats.agg(
        F.min("names").alias("names"),
        F.max("names").alias("other_names"),
        F.min(F.when(F.col("is_open"), F.col("file"))).alias("open_file"),
        F.min(F.when(F.size("widths") > 1, F.col("file"))).alias("ragged_file"),
    ).first()


def _require_well_formed(records: DataFrame, summary: Row, path: str) -> None:
    if summary.open_file:
        raise InvalidDataError(f"{summary.open_file} has a quote that is never closed.")
    if summary.names != summary.other_names:
        raise SchemaError(
            f"The files of {path} do not share one header: {summary.names} and {summary.other_names}."
        )
    if summary.ragged_file:
        ragged = records.filter(
            (F.col("file") == summary.ragged_file)
            & (F.size("fields") != len(summary.names))
        )
        num_fields, snippet = (
            ragged.orderBy(*_LINE, "part")
            .select(F.size("fields"), F.left("record", F.lit(80)))
            .first()
        )
        raise InvalidDataError(
            f"{summary.ragged_file} has {num_fields} fields instead of {len(summary.names)} at {snippet!r}."
        )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row. Window partitions are bounded by a split's lines or a file's splits."""
    annotated = _with_quote_states(lines)
    is_multiline = F.expr("begins_inside OR ends_inside")
    ends_record = F.expr("int(NOT ends_inside)").alias("ends")

    def merge_parts(parts: DataFrame, *partition_cols: str) -> DataFrame:
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy(*_LINE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        numbered = parts.withColumn(
            "record_no", F.zeroifnull(F.sum("ends").over(preceding))
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct(*_LINE, "begins_inside", "text"))
        ).alias("parts")
        grouped = numbered.groupBy(*partition_cols, "record_no").agg(
            sorted_parts, F.max("ends").alias("ends")
        )
        first_part_cols = (
            F.col("parts")[0][name].alias(name) for name in (*_LINE, "begins_inside")
        )
        return grouped.select(
            "file",
            *first_part_cols,
            F.array_join("parts.text", "\n").alias("text"),
            "ends",
        )

    fragments = materialize(
        merge_parts(annotated.filter(is_multiline).select("*", ends_record), *_SPLIT)
    )
    crosses_splits = F.expr("begins_inside OR ends = 0")
    record_dfs = [
        annotated.filter(~is_multiline),
        fragments.filter(~crosses_splits),
        merge_parts(fragments.filter(crosses_splits), "file"),
    ]
    single_line, within_split, across_splits = (
        df.select(*lines.columns) for df in record_dfs
    )
    return single_line.union(within_split).union(across_splits)


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add ``begins_inside`` and ``ends_inside``, which flag whether each line begins and ends inside quotes."""
    text = F.col("text")
    if_inside = ~text.contains('"') | _ends_in_quotes(F.concat(F.lit('"'), text))
    end_states = lines.withColumns(
        {"if_outside": _ends_in_quotes(text), "if_inside": if_inside}
    )
    transitions = end_states.selectExpr(
        *lines.columns,
        "if(if_outside = if_inside, int(if_inside), NULL) AS sets",
        "int(if_outside AND NOT if_inside) AS flips",
    )
    lines = materialize(
        _with_preceding_quote_state(
            transitions, Window.partitionBy(*_SPLIT).orderBy("number")
        )
    )

    split_end_state = F.max_by(F.expr("coalesce(sets, sets_before + flips)"), "number")
    splits = lines.groupBy(*_SPLIT).agg(
        split_end_state.alias("sets"), F.sum("flips").alias("flips")
    )
    split_states = _with_preceding_quote_state(
        splits, Window.partitionBy("file").orderBy("block")
    )
    joined = lines.join(
        as_lookup(
            split_states.selectExpr(*_SPLIT, "nvl(sets_before, flips_before) AS entry")
        ),
        [*_SPLIT],
    )
    start_state = F.expr("coalesce(sets_before, entry + flips_before)")
    states = {
        "begins_inside": start_state,
        "ends_inside": F.coalesce("sets", start_state + F.col("flips")),
    }
    return joined.withColumns({name: value % 2 == 1 for name, value in states.items()})


def _with_preceding_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the cumulative quote-state transition of all preceding rows.

    An odd state means inside quotes. A non-null ``sets`` takes precedence over ``flips`` in the same row.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    with_flip_count = df.withColumn(
        "flips_before", F.zeroifnull(F.sum("flips").over(preceding))
    )
    last_set_offset = F.last(
        F.expr("sets - flips - flips_before"), ignorenulls=True
    ).over(preceding)
    return with_flip_count.withColumn(
        "sets_before", last_set_offset + F.col("flips_before")
    )
