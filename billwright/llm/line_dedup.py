"""Deduplication of repeated runs of lines using a suffix array, keeping the first occurrence.

Each line is hashed to an id. A unique line cannot be part of a duplicate run, so only the segments
between unique lines are indexed. In their suffix array, all occurrences of a run form one interval
whose longest common prefix (LCP) is at least as long as the run, and these intervals nest. The
innermost interval in which a suffix is not the earliest gives the longest run that it duplicates.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from billwright.llm.rows import GROUPS_PER_PARTITION, field, with_row_key, unpack_rows
from billwright.llm.suffix_array import build_suffix_array
from billwright.llm.words import WHITE_SPACE
from billwright.operators.joins import join_summary, union_all
from billwright.session import shuffle_partitions, task_row_limit
from billwright.sources.scratch import materialize

# Each suffix array range leaves only a few rows unresolved, so one task can merge this many ranges.
_RANGES_PER_TASK = 4096

_SUFFIX_SCHEMA = "rank bigint, key bigint, position int, lcp int, is_open boolean"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove every line, and every run of lines, that also starts earlier in the corpus.

    Lines are split on line feeds, trimmed, and compared by 128-bit digest. A blank line is removed
    only as part of a duplicate run that contains text. By default, only the first occurrence of any
    other line is kept; `min_lines` and `min_chars` set the minimum size of a removed run, with each
    line ending counted as one character. Occurrences are ordered by document id, then line number.
    Among duplicate rows, one is treated as the earliest.

    Returns the documents with the remaining `text`, the input's `n_lines`, `n_removed_lines`, and
    `removed_runs`: the maximal runs, which may overlap, as half-open ranges of 0-based line numbers.
    A null or empty text has no lines and is unchanged. A document whose lines are all removed is
    kept, with an empty text.

    Texts are not truncated. Rows with null or duplicate ids are processed normally. Other columns
    are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("a run needs at least one line and one character")
    docs = with_row_key(docs)
    segments = materialize(_repeated_stretches(docs, min_lines, min_chars))
    doc_window = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    removals = (
        _later_copies(segments)
        .withColumn("reached", greatest("start", prev_max_end))
        .filter("end > reached")
        .groupBy("key")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("runs"),
            flatten(collect_list(sequence("reached", col("end") - 1))).alias("gone"),
        )
    )
    lines = col("lines")
    retained_indices = array_except(sequence(lit(0), F.size(lines) - 1), "gone")
    deduped_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    return unpack_rows(
        docs.join(removals, "key", "left").withColumn("lines", _lines(field("text"))),
        text=when(isnull("gone"), field("text")).otherwise(deduped_text),
        n_lines=F.size(lines).cast("bigint"),
        n_removed_lines=coalesce(array_size("gone"), lit(0)).cast("bigint"),
        removed_runs=coalesce("runs", array()),
    )


def _lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())


def _repeated_stretches(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the lines in segments of repeated lines that are long enough to contain a run.

    `left` is the number of lines remaining in the segment. `needs` is the minimum line count of a
    run starting at that line, or null if the remaining lines are too few or all blank.
    """
    trimmed_line = btrim("line", lit(WHITE_SPACE))
    lines = materialize(
        docs.select("key", posexplode(_lines(field("text"))).alias("position", "line"))
        .withColumns(
            {"symbol": unhex(md5(trimmed_line)), "chars": length(trimmed_line) + 1}
        )
        .drop("line")
    )
    repeated_symbols = (
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    doc_window = Window.partitionBy("key").orderBy("position")
    segment_window = Window.partitionBy("key", "sequence")
    lines_for_min_chars = count("*").over(
        segment_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    remaining_chars = F.max(col("offset") + col("chars")).over(segment_window) - col(
        "offset"
    )
    can_start_run = (
        (remaining_chars >= min_chars)
        & (col("left") >= min_lines)
        & isnotnull("to_text")
    )
    next_nonblank = F.min(expr("IF(chars > 1, position, NULL)")).over(
        segment_window.orderBy("left")
    )
    min_run_length = greatest(lines_for_min_chars, lit(min_lines), "to_text")
    return (
        join_summary(lines, repeated_symbols, "symbol", "inner")
        .withColumn("sequence", col("position") - row_number().over(doc_window))
        .withColumn("offset", F.sum("chars").over(doc_window) - col("chars"))
        .withColumn(
            "left", F.max("position").over(segment_window) - col("position") + 1
        )
        .withColumn("to_text", next_nonblank - col("position") + 1)
        .withColumn("needs", when(can_start_run, min_run_length))
        .withColumn("starts", count("needs").over(segment_window))
        .filter("starts > 0")
        .select("key", "sequence", "position", "symbol", "left", "needs")
    )


def _later_copies(segments: DataFrame) -> DataFrame:
    """Return the longest previously seen run starting at each line, if it meets the minimum size."""
    suffix_array = build_suffix_array(segments)
    suffixes = materialize(
        segments.filter("needs IS NOT NULL")
        .join(suffix_array.ranks, ["key", "position"])
        .select("rank", "left", "needs", struct("key", "position").alias("place"))
    )
    distinct_suffixes = (
        suffixes.groupBy("rank")
        .agg(F.min("place").alias("first"), F.min("needs").alias("needs"))
        .join(suffix_array.lcp, "rank")
        .selectExpr(
            "rank", "first.*", "IF(lcp < needs, 0, lcp) AS lcp", "true AS is_open"
        )
    )
    first_occurrences = _longest_earlier_matches(distinct_suffixes, suffix_array.size)
    return (
        suffixes.join(first_occurrences, "rank")
        .withColumn("length", expr("IF(place = struct(key, position), lcp, left)"))
        .filter("length >= needs")
        .selectExpr(
            "place.key", "place.position AS start", "place.position + length AS end"
        )
    )


def _longest_earlier_matches(suffixes: DataFrame, size: int) -> DataFrame:
    """Replace each suffix's `lcp` with its longest common prefix with any earlier suffix.

    Rank ranges are resolved in parallel. Unresolved rows at their boundaries are merged into wider
    ranges, so an LCP interval may be of any size.
    """
    spark, resolved_dfs = suffixes.sparkSession, []
    num_ranges = GROUPS_PER_PARTITION * shuffle_partitions(spark)
    range_width = min(size // num_ranges + 1, task_row_limit(spark))
    while range_width <= size:
        pass_result = materialize(_settle_ranges(suffixes, range_width, is_whole=False))
        resolved_dfs.append(pass_result.filter("NOT is_open"))
        suffixes = pass_result.filter("is_open")
        range_width = range_width * _RANGES_PER_TASK
    return union_all(
        [*resolved_dfs, _settle_ranges(suffixes, range_width, is_whole=True)]
    )


def _settle_ranges(suffixes: DataFrame, range_width: int, is_whole: bool) -> DataFrame:
    """Traverse each range's LCP intervals bottom-up, keeping the earliest suffix per interval.

    A suffix is resolved and popped once the neighbour with the longest common prefix is earlier.
    """

    def resolve_range(table: pa.Table) -> pa.Table:
        table = table.drop_columns("range").sort_by("rank")
        lcp = [*table["lcp"].to_pylist(), 0]
        positions = [*zip(table["key"].to_pylist(), table["position"].to_pylist()), ()]
        stack, sentinel = [], [-1] * is_whole
        for current in [*sentinel, *range(len(table)), *sentinel]:
            while len(stack) > 1:
                prev, top = stack[-2:]
                resolved_by_prev = (
                    lcp[top] >= lcp[current] and positions[prev] < positions[top]
                )
                if not (
                    resolved_by_prev
                    or (
                        lcp[current] >= lcp[top] and positions[current] < positions[top]
                    )
                ):
                    break
                lcp[current], lcp[top] = sorted((lcp[current], lcp[stack.pop()]))
            stack.append(current)
        is_unresolved = pc.is_in(pa.array(range(len(table))), pa.array(stack))
        columns = [*table.columns[:3], pa.array(lcp[:-1], pa.int32()), is_unresolved]
        return pa.table(columns, table.column_names)

    grouped_by_range = suffixes.withColumn(
        "range", expr(f"rank div {range_width}")
    ).groupBy("range")
    return grouped_by_range.applyInArrow(resolve_range, _SUFFIX_SCHEMA)
