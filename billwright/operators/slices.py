"""Range-partition ordered rows into contiguous slices of roughly equal size, one per task.

`repartitionByRange` resamples its boundaries whenever a plan runs, so two reads of its result may
put a row in different partitions. The operators here read their slices more than once, typically
for per-slice aggregates and then for the rows, so they fix the boundaries up front from a sample.
The sample only affects load balancing: any boundaries give the same result, even after executor loss.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    lit,
    rank,
    unix_date,
    unix_micros,
    when,
)

from billwright.session import task_row_limit

SLICE_COLUMN = "_slice"

# Together these cap the sample size, regardless of table size.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True, eq=False)
class Slices:
    """Range partitioning by `position`, an integer-array sort key, with ascending boundaries `cuts`.

    Rows with equal positions share a slice, and rows with a null position go to the first. When
    more slices are needed than the sample supports, each range between two boundaries is split by
    rank into `parts` slices.
    """

    position: Column
    cuts: list[list[int]]
    parts: int = 1

    @classmethod
    def sample(
        cls, df: DataFrame, position: Column, row_count: int, num_slices: int
    ) -> Slices:
        """Sample boundaries for up to `num_slices` slices. `row_count` may be approximate."""
        num_slices = min(num_slices, MAX_SLICES)
        if num_slices < 2 or row_count == 0:
            return cls(position, [])
        fraction = min(1.0, SAMPLES_PER_SLICE * num_slices / row_count)
        sampled = df.sample(fraction, seed=0).select(position).collect()
        sort_keys = sorted(sort_key for (sort_key,) in sampled if None not in sort_key)
        boundary_indices = sorted(
            {len(sort_keys) * n // num_slices for n in range(1, num_slices)}
        )
        return cls(
            position,
            [sort_keys[index] for index in boundary_indices] if sort_keys else [],
        )

    @classmethod
    def of_requests(cls, df: DataFrame) -> Slices:
        """Build `request_id` ranges sized to roughly the per-task row limit."""
        row_count = df.count()
        num_slices = math.ceil(row_count / task_row_limit(df.sparkSession))
        slices = cls.sample(df, array("request_id"), row_count, num_slices)
        return replace(slices, parts=max(1, math.ceil(num_slices / MAX_SLICES)))

    @property
    def count(self) -> int:
        return (len(self.cuts) + 1) * self.parts

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the zero-based `SLICE_COLUMN` using an unrolled binary search over the boundaries."""
        boundaries = array_constant(self.cuts, "array<array<bigint>>")
        slice_id = col(SLICE_COLUMN)
        df = df.withColumns({"_position": self.position, SLICE_COLUMN: lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate_id = slice_id + (1 << bit)
            reaches_boundary = col("_position") >= get(boundaries, candidate_id - 1)
            df = df.withColumn(
                SLICE_COLUMN, when(reaches_boundary, candidate_id).otherwise(slice_id)
            )
        if self.parts > 1:
            slice_window = Window.partitionBy(SLICE_COLUMN)
            preceding_count = rank().over(slice_window.orderBy("_position")) - 1
            part = preceding_count / F.count("*").over(slice_window) * self.parts
            df = df.withColumn(SLICE_COLUMN, slice_id * self.parts + part.cast("int"))
        return df.drop("_position")

    def spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition by slice id modulo the partition count, giving `parts` slices per partition."""
        return sliced.repartitionById(len(self.cuts) + 1, SLICE_COLUMN)

    def group(self, sliced: DataFrame) -> GroupedData:
        """Group by slice, re-aliasing columns so that DataFrames with shared lineage can cogroup."""
        return self.spread(sliced).toDF(*sliced.columns).groupBy(SLICE_COLUMN)


def as_integers(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Convert integer, date and timestamp columns to bigints with the same sort order."""
    conversions = {"date": unix_date, "timestamp": unix_micros}
    dtypes = dict(df.dtypes)
    return [conversions.get(dtypes[name], col)(name).cast("bigint") for name in columns]


def array_constant(values: list, data_type: str) -> Column:
    """Build a large array as a single constant; `lit` would create one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)
