"""Read tables from a directory using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from billwright.schemas import TABLES
from billwright.session import run_concurrently, repartition_if_small
from billwright.sources import files
from billwright.sources.releases import PublishedTable, Release


class MissingColumnError(ValueError):
    """A stored table is missing columns declared in its schema."""


class StaleOutputError(RuntimeError):
    """A table has changed in both an output directory and the input it was built from."""


class Tables:
    """Read access to the tables in a directory, by name.

    The directory contains either one `<name>.parquet` per table or the output of earlier jobs. An
    output directory exposes the tables those jobs published and falls back to their input for
    the rest.

    A published table is stale if the size of its input table has changed. A stale copy falls back
    to the input; reading any other stale table raises `StaleOutputError`.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, str(root_dir))
        self.release = Release.latest(spark, self.folder)
        self._input_bytes: dict[str, int | None] = {}

    @cached_property
    def input(self) -> Tables:
        """The input tables that this output directory was built from."""
        return Tables(self.spark, self.release.input_dir)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: str) -> bool:
        if self.release is None:
            return name in TABLES and files.exists(self.spark, self._path(name))
        return name in self.release.tables or name in self.input

    def read(self, name: str, partition: Mapping[str, list] | None = None) -> DataFrame:
        """Read a table, using `partition` for partition pruning if the table is partitioned."""
        if self.release is None:
            path = self._path(name)
            return self.spark.read.schema(TABLES[name].schema).parquet(path)
        table = self.published(name)
        if table is None:
            return self.input.read(name, partition)
        if table.extends_input:
            return table.changed(
                self.input.read(name, partition), self.folder, table.parts
            )
        base_df = table.base(self.spark, self.folder, partition)
        return table.changed(base_df, self.folder, table.parts[1:])

    def published(self, name: str) -> PublishedTable | None:
        """Return the table's manifest entry, or None if it should be read from the input."""
        table = self.release.tables.get(name)
        if (
            table
            and table.input_bytes
            and self.input_bytes(name) not in (table.input_bytes, None)
        ):
            if table.is_copy:
                return None
            raise StaleOutputError(
                f"{name} has changed in both {self.folder} and its input {self.input.folder}; "
                "use a new output folder, or bring new rows in through load_tables"
            )
        return table

    def input_bytes(self, name: str) -> int | None:
        """Return the size in bytes of the named input table, or None if it does not exist."""
        if name not in self._input_bytes:
            self._input_bytes[name] = (
                self.input.stored_bytes(name) if name in self.input else None
            )
        return self._input_bytes[name]

    def names(self) -> list[str]:
        """Return the names of all tables readable from this directory."""
        if self.release is None:
            return [name for name in TABLES if name in self]
        return sorted({*self.release.tables, *self.input.names()})

    def counter(self, name: str) -> int | None:
        """Return a counter that earlier jobs committed with their tables, or None if unset."""
        if self.release is None:
            return None
        if name in self.release.counters:
            return self.release.counters[name]
        return self.input.counter(name)

    def require(self, *names: str) -> None:
        """Raise if a table or column is missing. A plain read fills missing columns with nulls."""
        if self.release is None:
            run_concurrently(
                self.spark, [partial(self._require_columns, name) for name in names]
            )
        else:
            self.input.require(*(name for name in names if not self.published(name)))

    def stored_bytes(self, name: str) -> int:
        """Return the total size in bytes of the files that a table is read from."""
        if self.release is None:
            return files.size(self.spark, self._path(name))
        table = self.published(name)
        input_bytes = (
            self.input_bytes(name) if table is None or table.extends_input else 0
        )
        return input_bytes + self._part_bytes(table.parts if table else [])

    def _part_bytes(self, parts: list[str]) -> int:
        return sum(files.size(self.spark, f"{self.folder}/{part}") for part in parts)

    def _require_columns(self, name: str) -> None:
        actual_schema = self.spark.read.parquet(self._path(name)).schema
        missing = _column_paths(TABLES[name].schema) - _column_paths(actual_schema)
        if missing:
            raise MissingColumnError(
                f"{self._path(name)} lacks {', '.join(sorted(missing))}"
            )

    def _path(self, name: str) -> str:
        if name not in TABLES:
            raise KeyError(f"{name} is no input table, and no job has published it")
        return f"{self.folder}/{name}.parquet"


def distinct_calls(log_df: DataFrame, *call_names: str) -> DataFrame:
    """Deduplicate a log by call id (its first column), optionally filtering by call name.

    Duplicates are dropped map-side before the shuffle, so a heavily redelivered call causes no skew.
    """
    id_column = log_df.columns[0]
    if call_names:
        log_df = log_df.filter(log_df["call_name"].isin(*call_names))
    calls = log_df.dropDuplicates([id_column])
    has_json = any(name.endswith("_json") for name in log_df.columns)
    return repartition_if_small(calls, id_column) if has_json else calls


def _column_paths(data_type: DataType) -> set[str]:
    if isinstance(data_type, ArrayType):
        return _column_paths(data_type.elementType)
    if not isinstance(data_type, StructType):
        return set()
    nested = {
        f"{f.name}.{path}"
        for f in data_type.fields
        for path in _column_paths(f.dataType)
    }
    return set(data_type.names) | nested
