"""Gapless global row numbering in one shuffle, without a single-partition window.

Rows are range-partitioned into slices. Each slice is numbered in its own task and offset by the
row count of the preceding slices. The sort columns must together uniquely identify a row.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from billwright.operators.slices import (
    SLICE_COLUMN,
    Slices,
    array_constant,
    as_integers,
)
from billwright.session import min_slice_rows, shuffle_partitions
from billwright.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort the rows and number them from 1. Nothing is materialized, so this is suitable for views.

    The sort columns are scanned several times, so materialize an expensive input first.
    """
    spark, row_count = df.sparkSession, df.count()
    target_slices = max(
        2, min(row_count // min_slice_rows(spark), shuffle_partitions(spark))
    )
    slices = Slices.sample(
        df, array(*as_integers(df, order_by)), row_count, target_slices
    )
    sliced = slices.assign(df)
    offset, _ = _compute_slice_offsets(sliced)
    row_number = offset + F.row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    )
    numbered = slices.spread(sliced).withColumn(output_col, row_number)
    return numbered.sortWithinPartitions(SLICE_COLUMN, *order_by).drop(SLICE_COLUMN)


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str,
    last_id: int,
    eligible: Column | None = None,
) -> tuple[DataFrame, int]:
    """Assign consecutive ids after `last_id` to eligible rows in sort order; other rows get null.

    Returns the materialized rows and the last id assigned, which the next run continues from. Each
    row's slice and position are materialized before ids are derived from them, and a retried task
    sorts the same rows in the same order, so ids are stable once they have been read.
    """
    eligible = lit(True) if eligible is None else eligible
    position = monotonically_increasing_id() % (1 << _ROW_BITS) + 1
    indexed = materialize(
        df.withColumn(id_col, eligible)
        .repartitionByRange(*order_by)
        .sortWithinPartitions(desc(id_col), *order_by)
        .withColumns({SLICE_COLUMN: spark_partition_id(), "_place": position})
    )
    offset, id_count = _compute_slice_offsets(indexed.filter(col(id_col)))
    new_id = when(col(id_col), last_id + offset + col("_place"))
    return (
        indexed.withColumn(id_col, new_id).drop(SLICE_COLUMN, "_place"),
        last_id + id_count,
    )


def _compute_slice_offsets(sliced: DataFrame) -> tuple[Column, int]:
    """Return each row's slice offset (the row count of preceding slices) and the total row count."""
    sizes = dict(sliced.groupBy(SLICE_COLUMN).count().collect())
    slice_count = max(sizes, default=0) + 1
    *offsets, total = accumulate(
        (sizes.get(n, 0) for n in range(slice_count)), initial=0
    )
    return get(array_constant(offsets, "array<bigint>"), SLICE_COLUMN), total
