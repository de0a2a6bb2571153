"""CSV and Parquet writers whose output round-trips unchanged, and a CSV reader that selects columns by name."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from segmentry.errors import MissingInputError, SchemaError, UnsafeOutputError
from segmentry.sources import folders
from segmentry.sources.csv_records import read_records
from segmentry.sources.publishing import resolve_published_path
from segmentry.sources.skipping import lookup_write_options, range_sort

# RFC 4180: quotes are doubled, not backslash-escaped, and leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``SchemaError`` naming the source and every missing required column. Extra columns are allowed."""
    present = set(actual)
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(f"{source} lacks required columns: {', '.join(missing)}")


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    optional: Collection[str] = (),
) -> DataFrame:
    """Read and cast the columns in ``column_types``, matched by header name. Missing ``optional`` columns are null.

    Empty fields, NaN and values that cannot be cast become null. See :func:`read_records` for the parsing rules. If
    the parent directory has a published version of the path, the latest one is read.
    """
    path = resolve_published_path(spark, path)
    if not folders.exists(spark, path):
        raise MissingInputError(f"{path} does not exist.")
    records, raw_columns = read_records(spark, path)
    raw_columns = dict.fromkeys(optional, F.lit("")) | raw_columns
    require_columns(raw_columns, column_types, path)
    return records.select(
        *(
            _cast_text(raw_columns[name], data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def _cast_text(text: Column, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        # Spreadsheets and pandas write integers as '25.0' when the column has missing values.
        text = F.regexp_replace(text, r"\.0+$", "")
    value = F.nullif(text, F.lit("")).try_cast(data_type)
    return F.nanvl(value, F.lit(None)) if data_type == "double" else value


def write_csv(df: DataFrame, folder: str, name: str) -> int:
    """Overwrite ``folder/name`` with CSV part files, each with a header, and return the row count."""
    observation = Observation()
    observed = df.observe(observation, F.count("*").alias("rows"))
    path = f"{folder}/{name}"
    _safe_overwrite_writer(observed, path).options(**_CSV_DIALECT).csv(path)
    return observation.get["rows"]


def write_parquet(
    df: DataFrame,
    folder: str,
    name: str,
    *,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
    lookup_by: Sequence[str] = (),
    sort_tasks: int | None = None,
) -> DataFrame:
    """Overwrite ``folder/name`` with Parquet and return a DataFrame that reads the written table.

    ``keep_other_partitions`` enables dynamic partition overwrite, replacing only the partitions present in ``df``.
    ``lookup_by`` sorts the table by those columns, using ``sort_tasks`` tasks if given, so that a filter on the first
    column skips nearly all of the data.
    """
    path = f"{folder}/{name}"
    if lookup_by:
        sorted_df = range_sort(
            df, *filter(None, [partition_by, *lookup_by]), tasks=sort_tasks
        )
        writer = _safe_overwrite_writer(sorted_df, path).options(
            **lookup_write_options(lookup_by[0])
        )
    else:
        writer = _safe_overwrite_writer(df, path)
    if partition_by:
        mode = "dynamic" if keep_other_partitions else "static"
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", mode)
    writer.parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise ``UnsafeOutputError`` if the path contains anything but Spark output."""
    for name in folders.list_names(df.sparkSession, path):
        if not name.startswith(("part-", "_", ".")) and "=" not in name:
            raise UnsafeOutputError(
                f"Refusing to replace {path}: '{name}' is not the output of a job."
            )
    return df.write.mode("overwrite")
