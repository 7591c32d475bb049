"""Detect benchmark contamination using a set similarity join with prefix filtering.

A probe is a benchmark item, or a sliding window over one, represented as a set of shingles. Any
document span that meets the containment threshold must include one of the probe's rarest shingles
(its prefix), so only those are joined with the corpus. Length and position filters then leave a few
probe-sized candidate windows, whose containment is verified against the actual words.

Matching does not shuffle full document text, and the benchmark can be of any size.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from billwright.llm.rows import (
    field,
    with_row_key,
    keyed_texts,
    map_texts,
    unpack_rows,
    word_count,
)
from billwright.llm.words import NO_PUNCTUATION, Words, shingle_hashes, text_chunks
from billwright.sources.scratch import materialize

# Maximum number of 64-bit slots in the broadcast Bloom filter (16 MB). A larger benchmark only
# raises the false positive rate, so more shingles reach the join.
_MAX_FILTER_SLOTS = 1 << 21
_BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching document spans to the benchmark and flagging contaminated documents.

    Each sliding window of `window` words in an item is a probe. The whole item is a single probe if
    it is shorter or `window` is None. A probe-length span matches if it contains at least
    `min_containment` of the probe's distinct shingles and, if `verbatim`, has identical words.
    """

    window: int | None = 13
    shingle_words: int = 5
    min_containment: float = 1.0
    verbatim: bool = True
    min_hit_percent: int = 5

    def __post_init__(self):
        if self.shingle_words < 1 or (self.window is not None and self.window < 1):
            raise ValueError("windows and shingles need at least one word")
        if not 0 < self.min_containment <= 1 or (
            self.verbatim and self.min_containment < 1
        ):
            raise ValueError(
                "containment must be above 0 and at most 1, and 1 to match verbatim"
            )


def mark_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark item (`item_id`, `text`).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Items with
    null text or no words match nothing, and duplicate items count once. Items with a null id
    contribute hits but are omitted from `item_ids`.

    Adds `n_words`, `n_hit`, `hit_spans` (half-open ranges of word positions), the sorted matching
    `item_ids`, and `contaminated`, which is true if there are hits and they cover at least
    `rule.min_hit_percent` percent of the words.

    Text is never truncated. Rows with null or duplicate ids are treated as separate documents.
    Other columns pass through unless an output column has the same name. Empty input produces an
    empty result.
    """
    docs_df = with_row_key(docs_df)
    probes = map_texts(partial(_probes, rule.window), "array<string>", col("text"))
    items_df = benchmark_df.select("item_id", probes.alias("probes"))
    items_df = materialize(
        items_df.select("item_id", explode("probes").alias("probe")).distinct()
    )
    matches_df = _matches(
        keyed_texts(docs_df), items_df.select("probe").distinct(), rule
    )
    hits_df = materialize(
        _aggregate_hits_per_document(matches_df.join(items_df, "probe"))
    )

    n_hit = coalesce("n_hit", lit(0))
    word_counts_df = docs_df.withColumn(
        "n_words", word_count(field("text"), NO_PUNCTUATION)
    )
    return unpack_rows(
        word_counts_df.join(hits_df, "key", "left"),
        n_words=col("n_words"),
        n_hit=n_hit,
        hit_spans=coalesce("spans", array()),
        item_ids=coalesce("item_ids", array()),
        contaminated=(n_hit > 0)
        & (100 * n_hit >= rule.min_hit_percent * col("n_words")),
    )


def _matches(texts_df: DataFrame, probes: DataFrame, rule: MatchRule) -> DataFrame:
    """Return each `probe` with the document `key`, `start` and `end` of its matching spans."""
    shingle_set = map_texts(
        partial(_probe_shingles, rule.shingle_words),
        "length int, width int, shingles array<struct<shingle: bigint, offset: int>>",
        col("probe"),
    )
    shingles_df = materialize(
        probes.withColumn("set", shingle_set).selectExpr(
            "probe",
            "set.length",
            "set.width",
            "size(set.shingles) AS size",
            "inline(set.shingles)",
        )
    )
    reach = dict(
        shingles_df.groupBy("width").agg(F.max(col("length") - col("width"))).collect()
    )
    frequencies_df = (
        texts_df.mapInArrow(
            partial(_count_shingles, _build_bloom_filter(shingles_df), reach),
            "shingle bigint, seen bigint",
        )
        .groupBy("shingle")
        .agg(F.sum("seen").alias("seen"))
    )
    frequency_window = Window.partitionBy("probe").orderBy(
        asc_nulls_first("seen"), "shingle"
    )
    prefixes_df = materialize(
        shingles_df.join(materialize(frequencies_df), "shingle", "left")
        .withColumn("needed", ceil(col("size") * Decimal(str(rule.min_containment))))
        .withColumn("rarity", row_number().over(frequency_window))
        .filter("rarity <= size - needed + 1 AND seen > 0")
    )
    occurrences_df = texts_df.mapInArrow(
        partial(_occurrences, _build_bloom_filter(prefixes_df), reach),
        "key bigint, shingle bigint, position bigint, n_words bigint, lead bigint, context string",
    )
    return _verify_candidates(occurrences_df.join(prefixes_df, "shingle"), rule)


def _verify_candidates(candidates_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Verify containment for each window that includes a joined shingle and fits in the document.

    A verbatim match also requires the shingle to be at the same offset as in the probe.
    """
    min_start = expr("greatest(position + width - length, 0)")
    max_start = expr("least(position, greatest(n_words - length, 0))")
    if rule.verbatim:
        aligned_start = col("position") - col("offset")
        min_start = greatest(min_start, aligned_start)
        max_start = least(max_start, aligned_start)
    common_shingles = array_intersect(
        _shingles(col("stretch")), _shingles(col("probe_words"))
    )
    matches_df = (
        candidates_df.filter("n_words - width + 1 >= needed")
        .filter(min_start <= max_start)
        .withColumns(
            {"context": split("context", " "), "probe_words": split("probe", " ")}
        )
        .withColumn("start", explode(sequence(min_start, max_start)))
        .withColumn(
            "stretch", expr("slice(context, int(start - position + lead + 1), length)")
        )
        .filter(size(common_shingles) >= col("needed"))
    )
    if rule.verbatim:
        matches_df = matches_df.filter("stretch = probe_words")
    return matches_df.selectExpr(
        "key", "probe", "start", "start + size(stretch) AS end"
    )


def _shingles(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - col("width") + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words, start, "width"), " ")
    )


def _aggregate_hits_per_document(matches_df: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("key", "span")
        .agg(F.min("start"), F.max("end"), collect_set("item_id"))
        .toDF("key", "span", "start", "end", "item_ids")
        .groupBy("key")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _build_bloom_filter(shingles_df: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter that sets three bits in one slot per shingle."""
    n_slots = min(
        1 << math.ceil(math.log2(4 * shingles_df.count() + 1)), _MAX_FILTER_SLOTS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {n}) & 63))" for n in _BIT_SHIFTS
    )
    slots_df = shingles_df.groupBy(col("shingle").bitwiseAND(n_slots - 1)).agg(
        bit_or(expr(mask_sql))
    )
    slot_idx, masks = (column.to_numpy() for column in slots_df.toArrow().columns)
    slots = np.zeros(n_slots, np.int64)
    slots[slot_idx] = masks
    return shingles_df.sparkSession.sparkContext.broadcast(slots)


def _filtered_shingles(
    words: Words, slots: np.ndarray, widths: Mapping[int, int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the shingles passing the Bloom filter per width, with text and start word indices."""
    hashes = words.hashes()
    for width in widths:
        shingles = shingle_hashes(hashes, width).view(np.int64)
        bits = slots[shingles & (len(slots) - 1)]
        word_idx = np.flatnonzero(bits)
        for shift in _BIT_SHIFTS:
            word_idx = word_idx[
                (bits[word_idx] >> (shingles[word_idx] >> shift & 63) & 1) == 1
            ]
        text_idx = np.searchsorted(words.first, word_idx, "right") - 1
        in_bounds = word_idx + width <= words.first[text_idx + 1]
        yield width, shingles[word_idx[in_bounds]], text_idx[in_bounds], word_idx[
            in_bounds
        ]


def _count_shingles(
    slots: Broadcast, reach: Mapping[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, chunk in text_chunks(batch["text"]):
            words = Words(chunk, NO_PUNCTUATION)
            for _, candidates, _, _ in _filtered_shingles(words, slots.value, reach):
                shingles, counts = np.unique(candidates, return_counts=True)
                yield pa.record_batch({"shingle": shingles, "seen": counts})


def _occurrences(
    slots: Broadcast, reach: Mapping[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shingle occurrences that pass the Bloom filter, with their surrounding context.

    The context extends up to `reach[width]` words on each side, enough to cover any probe. `lead`
    is the number of context words before the shingle.
    """
    for batch in batches:
        for rows, chunk in text_chunks(batch["text"]):
            words = Words(chunk, NO_PUNCTUATION)
            for width, shingles, text_idx, word_idx in _filtered_shingles(
                words, slots.value, reach
            ):
                start = np.maximum(word_idx - reach[width], words.first[text_idx])
                end = np.minimum(
                    word_idx + width + reach[width], words.first[text_idx + 1]
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"][rows].take(text_idx),
                        "shingle": shingles,
                        "position": word_idx - words.first[text_idx],
                        "n_words": words.counts[text_idx],
                        "lead": word_idx - start,
                        "context": pa.array(words.phrases(start, end), pa.string()),
                    }
                )


def _probes(window: int | None, items: list[bytes]) -> Iterator[list[bytes]]:
    words = Words(items, NO_PUNCTUATION)
    for offset, count in zip(words.first, words.counts):
        length = min(window or count, count)
        starts = offset + np.arange(count - length + 1 if count else 0)
        yield words.phrases(starts, starts + length)


def _probe_shingles(shingle_words: int, probes: list[bytes]) -> Iterator[tuple]:
    """Yield each probe's length, shingle width, and distinct shingles with their first offsets."""
    words = Words(probes, NO_PUNCTUATION)
    hashes = words.hashes()
    for start, length in zip(words.first.tolist(), words.counts.tolist()):
        width = min(shingle_words, length)
        shingles = shingle_hashes(hashes[start : start + length], width).view(np.int64)
        distinct_shingles, offsets = np.unique(shingles, return_index=True)
        yield length, width, list(zip(distinct_shingles.tolist(), offsets.tolist()))
