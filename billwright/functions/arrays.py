"""Helpers for arrays of structs in nested documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    collect_list,
    flatten,
    get,
    inline,
    sort_array,
    struct,
    transform,
)


def collect_ordered_list(element: Column, order_by: Sequence[str]) -> Column:
    """Aggregate a group's elements into an array sorted by the `order_by` columns."""
    return sort_array(collect_list(struct(*order_by, element.alias("_element"))))[
        "_element"
    ]


def unnest(
    df: DataFrame,
    array_col: str,
    fields: Sequence[str],
    carried: Sequence[Column | str],
) -> DataFrame:
    """Explode an array into one row per element, selecting `fields` and passing `carried` through.

    Zipping the requested fields allows nested column pruning; exploding the array itself would
    read every field.
    """
    arrays_df = df.select(*carried, *(f"{array_col}.{name}" for name in fields))
    return arrays_df.select(
        *arrays_df.columns[: len(carried)], inline(arrays_zip(*fields))
    )


def distinct_elements(structs: Column) -> Column:
    """Deduplicate structs by sorting, avoiding the pairwise comparisons of `array_distinct`."""

    def drop_adjacent_duplicates(sorted_array: Column) -> Column:
        return F.filter(
            sorted_array, lambda x, i: ~x.eqNullSafe(get(sorted_array, i - 1))
        )

    return flatten(transform(array(sort_array(structs)), drop_adjacent_duplicates))
