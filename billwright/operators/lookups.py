"""Flat and nested lookups by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, isnotnull, lit, struct

from billwright.functions.arrays import collect_ordered_list
from billwright.operators.timeline import Timeline


def lookup_by_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return one row per distinct non-null key, with `is_found` and the matching row, if any."""
    lookup_keys = keys.select(key).dropna().distinct()
    joined = lookup_keys.join(table.withColumn("is_found", lit(True)), key, "left")
    value_columns = [name for name in table.columns if name != key]
    return joined.select(key, isnotnull("is_found").alias("is_found"), *value_columns)


def lookup_with_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Attach each parent's children as an ordered array, which is empty if it has none.

    The children of a hot key are sorted in slices, but the array must still fit within Spark's
    2 GB row limit. For larger arrays, use `lookup_pages`.
    """
    children = children.filter(isnotnull(key))
    nested = Timeline.fit(children, key, order_by).gather(
        children, _child_struct(children, key), output_col
    )
    return parents.join(nested, key, "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def lookup_pages(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    page_size: int,
) -> DataFrame:
    """Like `lookup_with_children`, but with one row per `page_no` of at most `page_size` children.

    Every child is on exactly one page, and a parent without children has one empty page.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    children = children.filter(isnotnull(key))
    timeline = Timeline.fit(children, key, order_by)
    pages = (
        timeline.with_preceding(children, sums={"place": lit(1)})
        .withColumn("page_no", expr(f"place DIV {page_size:d} + 1"))
        .groupBy(key, "page_no")
        .agg(
            collect_ordered_list(_child_struct(children, key), order_by).alias(
                output_col
            )
        )
    )
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    empty_pages = unmatched_parents.withColumns(
        {"page_no": lit(1), output_col: array()}
    )
    return parents.join(pages, key).unionByName(empty_pages)


def _child_struct(children: DataFrame, key: str) -> Column:
    return struct(*(name for name in children.columns if name != key))
