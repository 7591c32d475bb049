"""Helpers for combining the boolean conditions produced by table and collection rules."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, treating null as false."""
    return reduce(and_, conditions, lit(True)).eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return reduce(or_, conditions, lit(False)).eqNullSafe(True)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def select_by_name(selector: str, options: Mapping[str, Column | str]) -> Column:
    """Return the option whose key matches the `selector` column, or null if none matches."""
    return coalesce(
        *(when(col(selector) == name, value) for name, value in options.items())
    )
