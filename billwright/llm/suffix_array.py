"""Build a generalised suffix array and its LCP array using distributed prefix doubling.

Each iteration doubles the prefix length that suffixes are sorted by, using the ranks of the
prefix's two halves (`front` and `back`). As in Larsson-Sadakane, a rank counts the smaller suffixes,
so splitting a group of tied ranks leaves other groups unchanged, and a sequence can be skipped once
the prefix length exceeds its length. Only distinct rank pairs are sorted, so duplicates cause no
task skew.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lag, lead, lit

from billwright.operators.joins import union_all
from billwright.operators.numbering import assign_ids
from billwright.operators.slices import SLICE_COLUMN, Slices
from billwright.session import min_slice_rows, shuffle_partitions
from billwright.sources.scratch import materialize

_END_SENTINEL = 0
_POSITION_KEYS = ["key", "sequence", "position"]
_RANK_PAIR_COLUMNS = ["front", "back"]


@dataclass(frozen=True)
class SuffixArray:
    """Lexicographic ordering of `size` suffixes.

    `ranks` holds the `rank` of the suffix at each `key` and `position`, defined as the number of
    smaller suffixes plus one. `lcp` maps each rank to `lcp`, the length of the longest common
    prefix with the next smaller suffix.
    """

    ranks: DataFrame
    lcp: DataFrame
    size: int


def build_suffix_array(symbols: DataFrame) -> SuffixArray:
    """Build a suffix array from rows of (`key`, `sequence`, `position`, `symbol`).

    Positions must be consecutive within a sequence and unique within a key. Doubling stops when an
    iteration breaks no more ties, at the latest when the prefix covers the longest sequence.
    """
    alphabet, _ = assign_ids(
        symbols.groupBy("symbol").count(), ["symbol"], "back", _END_SENTINEL
    )
    alphabet = _split_groups(alphabet.withColumn("front", lit(1).cast("bigint")))
    ranks = symbols.join(alphabet, "symbol").select(*_POSITION_KEYS, "rank")
    levels, finished = [], []
    while True:
        prefix_length = 1 << len(levels)
        pairs = materialize(_halves(ranks, prefix_length))
        rank_lookup = _split_groups(
            materialize(pairs.filter("is_open").groupBy(*_RANK_PAIR_COLUMNS).count())
        )
        unchanged = pairs.withColumnRenamed("front", "rank")
        if rank_lookup.filter("lower IS NOT NULL").count() == 0:
            break
        levels.append(rank_lookup)
        finished.append(unchanged.filter("is_spanned"))
        carried_over = unchanged.filter("NOT is_open AND NOT is_spanned")
        reranked = pairs.filter("is_open").join(rank_lookup, _RANK_PAIR_COLUMNS)
        ranks = union_all(
            df.select(*_POSITION_KEYS, "rank") for df in (reranked, carried_over)
        )
    return SuffixArray(
        ranks=union_all([*finished, unchanged]).select("key", "position", "rank"),
        lcp=_common_prefixes(alphabet, levels),
        size=symbols.count(),
    )


def _halves(ranks: DataFrame, prefix_length: int) -> DataFrame:
    """Return each suffix's rank pair. `is_open` is false for suffixes shorter than `prefix_length`."""
    sequence_window = Window.partitionBy("key", "sequence")
    return ranks.select(
        *_POSITION_KEYS,
        col("rank").alias("front"),
        lead("rank", prefix_length, _END_SENTINEL)
        .over(sequence_window.orderBy("position"))
        .alias("back"),
        (
            F.max("position").over(sequence_window) - col("position") + 1
            >= prefix_length
        ).alias("is_open"),
        (count("*").over(sequence_window) < prefix_length).alias("is_spanned"),
    )


def _split_groups(pair_counts: DataFrame) -> DataFrame:
    """Assign each pair its new `rank` and `lower`, the next smaller `back` with the same `front`.

    Pairs are range-partitioned into balanced slices. When a `front` value spans several slices,
    each later slice starts with a summary row for that value's pairs in the preceding slices.
    """
    spark = pair_counts.sparkSession
    num_pairs = pair_counts.count()
    num_slices = min(num_pairs // min_slice_rows(spark), shuffle_partitions(spark))
    slices = Slices.sample(
        pair_counts, array(*_RANK_PAIR_COLUMNS), num_pairs, num_slices
    )
    sliced = slices.assign(pair_counts)
    running_count = F.sum(F.sum("count")).over(
        Window.partitionBy("front").orderBy(SLICE_COLUMN)
    )
    summaries = (
        sliced.filter(col("front").isin([front for front, _ in slices.cuts]))
        .groupBy("front", SLICE_COLUMN)
        .agg(running_count.alias("count"), F.max("back").alias("back"))
        .withColumns({SLICE_COLUMN: col(SLICE_COLUMN) + 1, "is_summary": lit(True)})
    )
    group_window = Window.partitionBy(SLICE_COLUMN, "front").orderBy("back")
    rank = col("front") + F.sum("count").over(group_window) - col("count")
    return materialize(
        slices.spread(sliced.unionByName(summaries, allowMissingColumns=True))
        .withColumns({"rank": rank, "lower": lag("back").over(group_window)})
        .filter("is_summary IS NULL")
        .drop(SLICE_COLUMN, "is_summary", "count")
    )


def _common_prefixes(alphabet: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute `lcp` per rank: 0 where the first symbol changes, positive where a tie was broken.

    Adjacent suffixes split at a level share at least that level's prefix length. Their `back` ranks
    are then compared through the earlier levels to find the first mismatching symbol.
    """
    pairs = alphabet.limit(0).selectExpr("rank", "lower", "back AS upper", "0 AS lcp")
    for level, rank_lookup in reversed(list(enumerate(levels))):
        split_pairs = rank_lookup.filter("lower IS NOT NULL").select(
            "rank", "lower", "back", lit(1 << level)
        )
        pairs = _descend_lcp_level(pairs, rank_lookup, 1 << level).union(split_pairs)
    return pairs.select("rank", "lcp").union(alphabet.selectExpr("rank", "0"))


def _descend_lcp_level(
    pairs: DataFrame, rank_lookup: DataFrame, prefix_length: int
) -> DataFrame:
    """Descend to the back halves of two ranks if their front halves match, else to the front halves."""
    # Replace the end sentinel with a unique, non-matching value to avoid a skewed join key.
    pairs = pairs.withColumn(
        "lower", expr(f"IF(lower = {_END_SENTINEL}, -rank, lower)")
    )
    for side in ("lower", "upper"):
        halves = rank_lookup.selectExpr(
            f"rank AS {side}", f"struct(front, back) AS {side}_halves"
        )
        pairs = pairs.join(halves, side, "left")
    fronts_match = "lower_halves.front = upper_halves.front"
    return pairs.selectExpr(
        "rank",
        f"IF({fronts_match}, lower_halves.back, coalesce(lower_halves.front, lower)) AS lower",
        f"IF({fronts_match}, upper_halves.back, coalesce(upper_halves.front, upper)) AS upper",
        f"lcp + IF({fronts_match}, {prefix_length}, 0) AS lcp",
    )
