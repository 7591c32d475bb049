"""Table storage for a job: a read-only input and an output that it publishes changes to."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from billwright.session import run_concurrently
from billwright.sources import files
from billwright.sources.releases import FORMAT_OPTIONS, PublishedTable, Release
from billwright.sources.scratch import new_scratch_path
from billwright.sources.tables import Tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Replace:
    """Overwrite the whole table. `is_copy` marks the rows as identical to the input table's."""

    rows: DataFrame
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    is_copy: bool = False


@dataclass(frozen=True)
class Append:
    """Append rows without rewriting existing output data."""

    rows: DataFrame
    format: str = "parquet"


@dataclass(frozen=True)
class Upsert:
    """Replace rows with a matching key and insert the rest. `rows` must be unique by `key`."""

    rows: DataFrame
    key: Sequence[str]
    format: str = "parquet"


Change = Replace | Append | Upsert


class Store(Tables):
    """Writable tables, each read from the output if published there and otherwise from the input.

    Successive jobs that share an output directory therefore build on each other. Without an
    `output_dir`, the output is a scratch directory that lasts for the lifetime of the application.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir or new_scratch_path(spark))
        input_dir = files.qualify_path(spark, str(input_dir))
        if self.folder == input_dir:
            raise ValueError("the output folder must differ from the input folder")
        self.release = replace(
            self.release or Release(0, input_dir), input_dir=input_dir
        )

    def publish(
        self, changes: Mapping[str, Change], counters: Mapping[str, int] | None = None
    ) -> None:
        """Write the changes and commit them atomically with the counters."""
        self.commit(self.stage(changes, counters))

    def stage(
        self,
        changes: Mapping[str, Change],
        counters: Mapping[str, int] | None = None,
        copy_input: bool = True,
    ) -> Release:
        """Write the changes concurrently. They are not visible until the release is committed.

        The first append or upsert to an input table copies that table to the output. With
        `copy_input=False`, only the new rows are written and readers still depend on the input.
        """
        writes = [
            partial(self._apply, name, changes[name], copy_input) for name in changes
        ]
        staged_tables = dict(zip(changes, run_concurrently(self.spark, writes)))
        return self.release.successor(staged_tables, dict(counters or {}))

    def commit(self, release: Release) -> None:
        """Make a staged release visible. Fails if another run has published in the meantime."""
        release.save(self.spark, self.folder)
        self.release = release
        logger.info("Published release %d of %s", release.number, self.folder)

    def start_over(self, *names: str) -> None:
        """Reset the given tables to the input as of the next release. Counters are preserved."""
        retained = {
            name: table
            for name, table in self.release.tables.items()
            if name not in names
        }
        self.release = replace(self.release, tables=retained)

    def has_changed(self, name: str) -> bool:
        """Return whether the table has been published and is not just a copy of the input."""
        return name in self.release.tables and not self.release.tables[name].is_copy

    def last_written(self, name: str) -> DataFrame:
        """Read the most recent part of a published table, including its partition columns."""
        table = self.release.tables[name]
        return table.load(self.spark, self.folder, table.parts[-1:])

    def compact(self, min_parts: int = 2) -> None:
        """Compact each table that has at least `min_parts` new parts since its last compaction.

        Older parts are not read, so the cost scales with recent changes rather than table size. A
        table is fully rewritten only if it is unpartitioned and upserts exceed half of its size.
        """
        compacted_tables = {
            name: self._compacted(name, table)
            for name, table in self.release.tables.items()
            if len(table.parts) - table.compacted >= min_parts
        }
        if compacted_tables:
            self.commit(self.release.successor(compacted_tables, {}))

    def _compacted(self, name: str, table: PublishedTable) -> PublishedTable:
        if not table.partition_by and 2 * self._part_bytes(
            table.upserts
        ) > self.stored_bytes(name):
            return self._write(name, self[name], table.format)
        parts, recent_parts = (
            table.parts[: table.compacted],
            table.parts[table.compacted :],
        )
        df = table.changed(self[name].limit(0), self.folder, recent_parts)
        upsert_parts = [part for part in parts if part in table.upserts]
        if recent_upsert_parts := [
            part for part in recent_parts if part in table.upserts
        ]:
            upserts_df = table.load(self.spark, self.folder, recent_upsert_parts)
            merged_parts = self._write(
                name, df.join(upserts_df, table.key, "left_semi"), table.format
            ).parts
            parts, upsert_parts = parts + merged_parts, upsert_parts + merged_parts
            df = df.join(upserts_df, table.key, "left_anti")
        if recent_upsert_parts != recent_parts:
            parts = parts + self._write(name, df, table.format).parts
        return replace(table, parts=parts, upserts=upsert_parts, compacted=len(parts))

    def _apply(self, name: str, change: Change, copy_input: bool) -> PublishedTable:
        write_change = partial(self._write, name, change.rows, change.format)
        if isinstance(change, Replace):
            return replace(write_change(change.partition_by), is_copy=change.is_copy)
        if name not in self:
            return write_change()

        target_df = self[name]
        if target_df.dtypes != change.rows.dtypes:
            raise ValueError(
                f"cannot add rows of {change.rows.dtypes} to {name} {target_df.dtypes}"
            )
        merge_key = list(change.key) if isinstance(change, Upsert) else []
        table = self.published(name)
        if table and table.can_extend(change.format, merge_key):
            delta = write_change()
        elif table or copy_input:
            write_copy = partial(self._write, name, target_df, change.format)
            table, delta = run_concurrently(self.spark, [write_copy, write_change])
        else:
            delta = write_change()
            table = replace(delta, parts=[], compacted=0, extends_input=True)
        if merge_key:
            table = replace(table, key=merge_key, upserts=table.upserts + delta.parts)
        return replace(table, parts=table.parts + delta.parts, is_copy=False)

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
    ) -> PublishedTable:
        part = f"{name}/{self.release.number + 1:09d}-{uuid4().hex[:12]}"
        df.write.save(
            f"{self.folder}/{part}",
            file_format,
            partitionBy=list(partition_by) or None,
            **FORMAT_OPTIONS[file_format],
        )
        table = PublishedTable(
            [part], df.schema.jsonValue(), file_format, list(partition_by)
        )
        return replace(table, input_bytes=self.input_bytes(name))
