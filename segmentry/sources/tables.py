"""Schema-validated access to the tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.errors import MissingInputError
from segmentry.sources import folders, schemas
from segmentry.sources.files import read_csv, require_columns
from segmentry.sources.publishing import Published
from segmentry.sources.schemas import TableSpec


@dataclass
class Tables:
    """The tables in ``data_dir``, each resolved and validated on first access.

    A table is read from ``<name>.parquet`` if it exists and otherwise from its CSV file, matching columns by name.
    Either may be a single file or a folder of files. Extra columns are dropped. Tables published by jobs take
    precedence over the folder's own files, and are pinned to the version that was current on first access.
    """

    spark: SparkSession
    data_dir: str

    @cached_property
    def learners(self) -> DataFrame:
        return self.read(schemas.LEARNERS)

    @cached_property
    def courses(self) -> DataFrame:
        return self.read(schemas.COURSES)

    @cached_property
    def enrollments(self) -> DataFrame:
        return self.read(schemas.ENROLLMENTS)

    @cached_property
    def arrivals(self) -> DataFrame:
        """The enrollments for jobs that need ``received_at``, which is only guaranteed in the Parquet source."""
        return self.read(
            replace(
                schemas.ENROLLMENTS,
                csv_name=None,
                advice_if_missing="This job needs arrival times.",
            )
        )

    @cached_property
    def clusters(self) -> DataFrame:
        return self.read(schemas.LEARNER_CLUSTERS)

    @cached_property
    def uploads(self) -> DataFrame:
        return self.read(schemas.CSV_UPLOADS)

    @cached_property
    def requests(self) -> DataFrame:
        return self.read(schemas.DASHBOARD_REQUESTS)

    @cached_property
    def searches(self) -> DataFrame:
        return self.read(schemas.SAVED_SEARCHES)

    @property
    def inputs(self) -> dict[str, DataFrame]:
        """The three source tables that all others are derived from, keyed by name."""
        return {
            "learners": self.learners,
            "courses": self.courses,
            "enrollments": self.enrollments,
        }

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        updated = copy(self)
        vars(updated).update(overrides)
        return updated

    def holds_parquet(self, spec: TableSpec) -> bool:
        """Return whether the table exists in Parquet format."""
        return folders.exists(self.spark, self._parquet_path(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with exactly the columns and types defined by ``spec``."""
        parquet_path = self._parquet_path(spec)
        if self.holds_parquet(spec):
            return _cast_to_schema(
                self.spark.read.parquet(parquet_path), spec, parquet_path
            )
        if spec.csv_name and folders.exists(
            self.spark, self._published.path(spec.csv_name)
        ):
            return self.read_csv(spec)
        raise self._missing(spec, filter(None, [f"{spec.name}.parquet", spec.csv_name]))

    def stream(self, spec: TableSpec, files_per_batch: int) -> DataFrame:
        """Read a Parquet table as a stream, starting with its existing files and then picking up new ones."""
        path = self._parquet_path(spec)
        if not folders.exists(self.spark, path):
            raise self._missing(spec, [f"{spec.name}.parquet"])
        # The file source requires a folder or a glob, so a single file is passed as a glob that matches only that file.
        source = (
            path
            if folders.is_folder(self.spark, path)
            else f"{self.data_dir}/{{{spec.name}.parquet}}"
        )
        reader = self.spark.readStream.schema(self.spark.read.parquet(path).schema)
        return _cast_to_schema(
            reader.option("maxFilesPerTrigger", files_per_batch).parquet(source),
            spec,
            path,
        )

    def read_csv(self, spec: TableSpec) -> DataFrame:
        """Read a table from CSV. Columns that the CSV format does not include are null."""
        headers = {
            field: field.csv_header or field.optional_header for field in spec.fields
        }
        column_types = {
            header: field.data_type for field, header in headers.items() if header
        }
        optional_headers = [
            field.optional_header for field in spec.fields if field.optional_header
        ]
        df = read_csv(
            self.spark,
            self._published.path(spec.csv_name),
            column_types,
            optional_headers,
        )
        columns = {
            field: df[header] if header else F.lit(None)
            for field, header in headers.items()
        }
        return df.select(
            *(
                column.cast(field.data_type).alias(field.name)
                for field, column in columns.items()
            )
        )

    @cached_property
    def _published(self) -> Published:
        return Published(self.spark, self.data_dir)

    def _parquet_path(self, spec: TableSpec) -> str:
        return self._published.path(f"{spec.name}.parquet")

    def _missing(self, spec: TableSpec, file_names: Iterable[str]) -> MissingInputError:
        message = f"Table '{spec.name}' is missing: {self.data_dir} has no {' or '.join(file_names)}."
        return MissingInputError(f"{message} {spec.advice_if_missing}".strip())


def _cast_to_schema(df: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    require_columns(df.columns, (field.name for field in spec.fields), path)
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.data_type}) AS {field.name}"
            for field in spec.fields
        )
    )
