"""Release manifests for atomic multi-table commits.

A job writes its tables to new directories and then creates a small numbered manifest that lists
the directories of every table. Readers use the highest-numbered manifest, so they never see a
partial run, and published data is never overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split_part
from pyspark.sql.types import StructType

from billwright.operators.joins import clear_output_partitioning, union_all
from billwright.sources import files

# By default the JSON writer drops null fields and truncates timestamps to milliseconds.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    },
}


class ConcurrentReleaseError(RuntimeError):
    """Another run committed to the same directory first, so this run's changes are not visible."""


@dataclass(frozen=True)
class PublishedTable:
    """The manifest entry for a published table.

    `parts` lists the table's data directories, oldest first; their names sort in the same order.
    Only the first part can be partitioned. Rows in a part listed in `upserts` replace all earlier
    rows with the same `key`. Compaction skips the first `compacted` parts.

    A table that shadows an input table records that table's size in `input_bytes`. If
    `extends_input` is set, its parts are applied on top of the input rows. If `is_copy` is set, it
    holds exactly the input rows in a new layout.
    """

    parts: list[str]
    schema: dict
    format: str = "parquet"
    partition_by: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    compacted: int = 1
    input_bytes: int | None = None
    extends_input: bool = False
    is_copy: bool = False

    def can_extend(self, file_format: str, key: list[str]) -> bool:
        """Return whether a part with this format and merge key (if any) can be appended."""
        return self.format == file_format and (
            key == self.key or not key or not self.key
        )

    def load(self, spark: SparkSession, output_dir: str, parts: list[str]) -> DataFrame:
        """Read the given parts as written, without merging upserts."""
        paths = [f"{output_dir}/{part}" for part in parts]
        schema = StructType.fromJson(self.schema)
        if parts != self.parts[:1]:
            schema = StructType(
                [f for f in schema.fields if f.name not in self.partition_by]
            )
        return spark.read.load(
            paths, self.format, schema, **FORMAT_OPTIONS[self.format]
        )

    def base(
        self,
        spark: SparkSession,
        output_dir: str,
        partition: Mapping[str, list] | None = None,
    ) -> DataFrame:
        """Read the first part and drop its partition columns, which only serve the file layout."""
        df = self.load(spark, output_dir, self.parts[:1])
        for column in set(self.partition_by).intersection(partition or {}):
            df = df.filter(col(column).isin(partition[column]))
        return df.drop(*self.partition_by)

    def changed(
        self, base_df: DataFrame, output_dir: str, parts: list[str]
    ) -> DataFrame:
        """Apply the appends and upserts in `parts` to `base_df` in order (merge-on-read)."""
        spark = base_df.sparkSession
        upsert_parts = [part for part in parts if part in self.upserts]
        if not upsert_parts:
            return (
                base_df.unionByName(self.load(spark, output_dir, parts))
                if parts
                else base_df
            )
        latest_upserts = self.load(spark, output_dir, upsert_parts).groupBy(*self.key)
        latest_upserts = latest_upserts.agg(
            F.max(_source_folder_name()).alias("_replaced_in")
        )
        delta_df = self.load(spark, output_dir, parts).withColumn(
            "_part", _source_folder_name()
        )
        union_df = union_all([base_df.withColumn("_part", lit("")), delta_df])
        merged_df = union_df.join(latest_upserts, self.key, "left").filter(
            "_part >= nvl(_replaced_in, '')"
        )
        # A downstream join on the key must shuffle both sides, or Spark cannot split a hot key.
        return clear_output_partitioning(merged_df.select(*base_df.columns))


def _source_folder_name() -> Column:
    return split_part("_metadata.file_path", lit("/"), lit(-2))


@dataclass(frozen=True)
class Release:
    """A snapshot of an output directory. Tables not listed in it are read from `input_dir`."""

    number: int
    input_dir: str
    tables: dict[str, PublishedTable] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, output_dir: str) -> Release | None:
        """Return the latest release in `output_dir`, or None if nothing has been published."""
        path = files.find_last_glob_match(spark, f"{output_dir}/_releases/*.json")
        if path is None:
            return None
        manifest = json.loads(files.read_text(spark, path))
        tables = {}
        for name, table in manifest.pop("tables").items():
            # In version 0.1 manifests, a key implied that every part after the first was an upsert.
            table.setdefault("upserts", table["parts"][1:] if table["key"] else [])
            tables[name] = PublishedTable(**table)
        return cls(tables=tables, **manifest)

    def successor(
        self, tables: dict[str, PublishedTable], counters: dict[str, int]
    ) -> Release:
        """Return the next release, with the given tables and counters added or updated."""
        return Release(
            self.number + 1,
            self.input_dir,
            self.tables | tables,
            self.counters | counters,
        )

    def save(self, spark: SparkSession, output_dir: str) -> None:
        path = f"{output_dir}/_releases/{self.number:09d}.json"
        try:
            with files.draft_of(spark, path) as staging_path:
                files.write_text(spark, staging_path, json.dumps(asdict(self)))
        except FileExistsError as error:
            raise ConcurrentReleaseError(
                f"{path} was published by another run"
            ) from error
