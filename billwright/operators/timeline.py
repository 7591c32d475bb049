"""Running aggregates and ordered lists per key, without sorting a hot key in a single task.

A window function sends each key to a single task. To handle skew, the rows of a hot key are split
into slices. The window runs per slice, and its results are merged with aggregates of the preceding
slices. Other keys are not split and cost the same as a plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    flatten,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from billwright.functions.arrays import collect_ordered_list
from billwright.operators.slices import SLICE_COLUMN, Slices, as_integers
from billwright.session import min_slice_rows, shuffle_partitions

# A key is hot once it fills a slice, which is this many times smaller than a shuffle partition.
SLICES_PER_PARTITION = 4


@dataclass(frozen=True, eq=False)
class Timeline:
    """A per-key row ordering, with slice boundaries for the hot keys.

    The order columns are integers, dates or timestamps that uniquely identify a row within its key.
    Once fitted, a timeline applies to any DataFrame with the same key and order columns.
    """

    key: str
    order: Sequence[str]
    is_hot: Column
    slices: Slices

    @classmethod
    def fit(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> Timeline:
        """Detect hot keys from a sample. `df` is read twice, so materialize it if it is expensive."""
        spark = df.sparkSession
        row_count = df.count()
        max_slices = SLICES_PER_PARTITION * shuffle_partitions(spark)
        num_slices = min(row_count // min_slice_rows(spark), max_slices)
        position = array(xxhash64(key), *as_integers(df, order_by))
        boundaries = (
            Slices.sample(df, position, row_count, num_slices).cuts
            if num_slices > 2
            else []
        )

        hot_hashes = {
            lower[0] for lower, upper in pairwise(boundaries) if lower[0] == upper[0]
        }
        is_hot = xxhash64(key).isin(sorted(hot_hashes))
        slices = Slices(
            when(is_hot, position),
            [boundary for boundary in boundaries if boundary[0] in hot_hashes],
        )
        return cls(key, order_by, is_hot, slices)

    def with_preceding(
        self,
        df: DataFrame,
        *,
        sums: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
        highest: Mapping[str, Column] | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add running aggregates over the preceding rows of each key, excluding the current row.

        `sums` gives running totals (0 for no rows), `latest` the last non-null value, if any, and
        `highest` the maximum. `within` lists additional columns to partition each key's rows by.
        Rows with a null key are kept, but their aggregate values are undefined.
        """
        sums, latest, highest = sums or {}, latest or {}, highest or {}
        group_keys = [self.key, *within]

        def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            totals = {
                name: coalesce(F.sum(name).over(preceding), lit(0)) for name in sums
            }
            last_values = {
                name: last(name, ignorenulls=True).over(preceding) for name in latest
            }
            return (
                totals
                | last_values
                | {name: F.max(name).over(preceding) for name in highest}
            )

        values = df.withColumns({**sums, **latest, **highest})
        if not self.slices.cuts:
            return values.withColumns(
                aggregate_preceding(
                    Window.partitionBy(*group_keys).orderBy(*self.order)
                )
            )

        sliced = self.slices.assign(values)
        slice_aggregates = aggregate_preceding(
            Window.partitionBy(*group_keys, SLICE_COLUMN).orderBy(*self.order)
        )
        partial_results = sliced.repartition(*group_keys, SLICE_COLUMN).withColumns(
            slice_aggregates
        )
        sort_key = struct(*self.order)
        prior_aggregates = (
            sliced.filter(self.is_hot)
            .groupBy(*group_keys, SLICE_COLUMN)
            .agg(
                *(F.sum(name).alias(name) for name in sums),
                *(
                    max_by(name, when(isnotnull(name), sort_key)).alias(name)
                    for name in latest
                ),
                *(F.max(name).alias(name) for name in highest),
            )
            .withColumns(
                aggregate_preceding(
                    Window.partitionBy(*group_keys).orderBy(SLICE_COLUMN)
                )
            )
            .select(
                *group_keys,
                SLICE_COLUMN,
                struct(*sums, *latest, *highest).alias("_carried"),
            )
        )
        merged_columns = {name: coalesce(name, f"_carried.{name}") for name in latest}
        merged_columns |= {name: greatest(name, f"_carried.{name}") for name in highest}
        for name in sums:
            total = col(name) + coalesce(f"_carried.{name}", lit(0))
            merged_columns[name] = total.cast(partial_results.schema[name].dataType)
        joined = partial_results.join(
            prior_aggregates, [*group_keys, SLICE_COLUMN], "left"
        )
        return joined.withColumns(merged_columns).select(*values.columns)

    def gather(self, df: DataFrame, element: Column, name: str) -> DataFrame:
        """Collect one ordered array per key. Slices are sorted separately, then concatenated."""
        elements = collect_ordered_list(element, self.order).alias(name)
        if not self.slices.cuts:
            return df.groupBy(self.key).agg(elements)
        regular_key_arrays = df.filter(~self.is_hot).groupBy(self.key).agg(elements)
        hot_key_arrays = (
            self.slices.assign(df.filter(self.is_hot))
            .groupBy(self.key, SLICE_COLUMN)
            .agg(elements)
            .groupBy(self.key)
            .agg(flatten(collect_ordered_list(col(name), [SLICE_COLUMN])).alias(name))
        )
        return regular_key_arrays.unionByName(hot_key_arrays)
