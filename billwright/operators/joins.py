"""Join helpers that keep tasks balanced when join keys are skewed.

None of these helpers forces a broadcast. Spark broadcasts a side whose measured size is small, and
otherwise shuffles both sides and splits skewed partitions across tasks. On a large cluster, skew
splitting requires `spark.shuffle.accurateBlockSkewedFactor`, which `build_session` sets.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit

from billwright.session import repartition_if_large

_PARTITION_COUNT_UPPER_BOUND = 10_000_000


def clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Make the next join or aggregation plan its own shuffle, without moving any rows."""
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a derived table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle. An input that was just grouped or joined on the key would skip its shuffle,
    forcing all rows of the hot key into one task.
    """
    return df.join(
        clear_output_partitioning(summary), on if isinstance(on, str) else list(on), how
    )


def join_in_small_tasks(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    row_count: int,
    how: str = "inner",
) -> DataFrame:
    """Join about `row_count` rows in partitions of bounded size. The keys must not be skewed."""
    left, right = (repartition_if_large(side, row_count, *keys) for side in (df, other))
    return left.join(right, list(keys), how)


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Semi-join `df` (unique on `key`) to `other`, whose keys are deduplicated before the shuffle."""
    return df.join(other.select(key).distinct(), key, "left_semi").select(*df.columns)


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` (unique on `key`) that have no match in `other`."""
    return df.join(other.select(key).distinct(), key, "left_anti").select(*df.columns)


def with_match_flag(
    df: DataFrame, unique_keys: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether each row's key is in `unique_keys`."""
    joined = join_summary(df, unique_keys.select(key, lit(True).alias(output_col)), key)
    return joined.select(*df.columns, isnotnull(output_col).alias(output_col))


def with_match_count(
    df: DataFrame, other: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the count of matching `other` rows to `df` (unique on `key`), or 0 if there are none."""
    counts = other.groupBy(key).agg(count("*").alias(output_col))
    joined = df.join(counts, key, "left")
    return joined.select(*df.columns, coalesce(output_col, lit(0)).alias(output_col))


def count_children(
    children: DataFrame, parents: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Count child rows per given parent. If `parents` is small, Spark filters before aggregating."""
    return semi_join(
        children.groupBy(key).agg(count("*").alias(output_col)), parents, key
    )


def first_calls(
    calls: DataFrame, key: str, eligible: Column | None = None
) -> DataFrame:
    """Return the `request_id` of the earliest eligible call for each key.

    Joining back on request id identifies these calls without shuffling a hot key to one partition.
    """
    eligible_calls = calls if eligible is None else calls.filter(eligible)
    return eligible_calls.groupBy(key).agg(F.min("request_id").alias("request_id"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_allow_missing_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Like `union_all`, but fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
