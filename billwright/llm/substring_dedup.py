"""Removing every passage that occurs twice in a corpus, by super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the lowest hash of any short
phrase in it. Equal windows have equal minimisers, and neighbouring windows mostly share theirs. So
a run of windows with one minimiser, a super-k-mer, travels as a single string to the bucket of that
minimiser. There its windows are sorted and counted by their words; hashes only route them.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from billwright.llm.rows import (
    GROUPS_PER_PARTITION,
    field,
    with_row_key,
    keyed_texts,
    map_texts,
    unpack_rows,
)
from billwright.llm.shared_tokens import shared_tokens
from billwright.llm.words import (
    Words,
    enumerate_groups,
    offsets,
    run_starts,
    shingle_hashes,
    text_chunks,
)
from billwright.operators.joins import join_summary
from billwright.session import shuffle_partitions, task_row_limit
from billwright.sources.scratch import materialize

_WINDOW_RANGE_SCHEMA = "key bigint, first int, windows int"
_DEDUPED_TEXT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint,"
    " removed_spans array<struct<start: bigint, end: bigint>>"
)

# A minimiser is split up once its runs would fill this share of a bucket.
_HOT_KEY_FRACTION = 0.05


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Cut each word that lies in a window whose words also start anywhere else, from all copies.

    Words are separated by ASCII white space and compared as written. Windows are judged on the
    input, and a repeat within one document counts, as does a repeated row.

    Returns the documents with the cut `text`, the input's `n_words`, `n_removed`, and
    `removed_spans` as half-open ranges of word positions. Outside those spans the text is
    untouched. A null text stays null, and one with fewer words than a window stays whole.

    Texts are read whole. A row with a null or repeated id is a document like any other. Other
    columns pass through, unless a result has their name, and no rows give no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = with_row_key(docs)
    runs = materialize(_suspect_runs(keyed_texts(docs), window))
    unique = _unique_windows(docs, runs, window)
    ranges = runs.selectExpr("key", "first", "windows", "true AS suspect").unionByName(
        unique.withColumn("suspect", lit(False))
    )
    verdicts = ranges.groupBy("key").agg(
        *(collect_list(name).alias(name) for name in ("first", "windows", "suspect"))
    )
    verdict = [col(name) for name in verdicts.columns[1:]]
    cut = map_texts(
        partial(_remove_repeated_windows, window),
        _DEDUPED_TEXT_SCHEMA,
        field("text"),
        *verdict,
    )
    return unpack_rows(
        docs.join(verdicts, "key", "left").withColumn("cut", cut),
        text=coalesce("cut.text", field("text")),
        **{
            name: col("cut")[name] for name in ("n_words", "n_removed", "removed_spans")
        },
    )


def _phrase_words(window: int) -> int:
    """The length of a minimiser: longer ones repeat less by chance, but give shorter runs."""
    return math.ceil(window / 3)


def _windows_per_run(window: int) -> float:
    return (window - _phrase_words(window) + 2) / 2


def _suspect_runs(texts: DataFrame, window: int) -> DataFrame:
    """The runs whose minimiser occurs more than once. No window of another run can repeat."""
    (size,) = texts.agg(F.sum(octet_length("text"))).first()
    most_words = (size or 0) / 2
    shared = shared_tokens(
        texts, partial(_runs, window), most_words / _windows_per_run(window)
    )
    return shared.filter("note != 0").selectExpr(
        "key",
        "token AS minimiser",
        "int(shiftright(note, 32)) AS first",
        "int(note & 4294967295) AS windows",
    )


def _runs(window: int, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run's minimiser and text, and its first window and length packed into one number.

    A run that holds its minimiser twice may repeat its own windows. It gets a second entry without
    windows, so that it counts as shared.
    """
    words = Words(texts)
    phrases = shingle_hashes(words.hashes(), _phrase_words(window))
    per_window = window - _phrase_words(window) + 1
    lowest, covered = phrases, 1
    while covered < per_window:
        step = min(covered, per_window - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered = covered + step

    text, start = words.windows(window)
    begins = run_starts(lowest[start], text)
    lengths = np.diff(begins, append=len(start))
    text, start = text[begins], start[begins]
    minimisers = lowest[start]
    run, step = enumerate_groups(lengths + per_window - 1)
    twice = np.flatnonzero(
        np.bincount(run[phrases[start[run] + step] == minimisers[run]]) > 1
    )
    return (
        np.concatenate([minimisers, minimisers[twice]]),
        np.concatenate([text, text[twice]]),
        np.concatenate(
            [(start - words.first[text]) << 32 | lengths, np.zeros_like(twice)]
        ),
    )


def _unique_windows(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """The ranges of windows in the suspect runs that turn out to occur only once.

    Asking for these lets equal strings collapse before each shuffle: a string with several copies
    has no unique window, so its owners need not be remembered. The runs of a very common minimiser
    are taken apart, and each of their windows goes to a bucket of its own hash.
    """
    spark = docs.sparkSession
    runs_per_bucket = task_row_limit(spark) / _windows_per_run(window)
    buckets = max(
        GROUPS_PER_PARTITION * shuffle_partitions(spark),
        math.ceil(runs.count() / runs_per_bucket),
    )
    counts = runs.groupBy("minimiser").count()
    common = counts.filter(col("count") > max(2, _HOT_KEY_FRACTION * runs_per_bucket))
    run = struct("minimiser", isnotnull("count").alias("hot"), "first", "windows")
    wanted = (
        join_summary(runs, common, "minimiser").groupBy("key").agg(collect_list(run))
    )
    strings = docs.join(wanted.toDF("key", "runs"), "key").mapInArrow(
        partial(_super_kmers, window),
        "minimiser bigint, hot boolean, first int, key bigint, words string",
    )

    owner = [F.min("key").alias("key"), F.min("first").alias("first")]
    distinct = strings.groupBy("words").agg(
        *owner,
        F.count("*").alias("copies"),
        F.min(when(~col("hot"), col("minimiser"))).alias("route"),
    )
    single_windows = (
        distinct.filter("route IS NULL")
        .withColumn("words", split("words", " "))
        .withColumn("step", explode(sequence(lit(0), F.size("words") - window)))
        .withColumn("words", array_join(F.slice("words", col("step") + 1, window), " "))
        .withColumn("first", col("first") + col("step"))
        .groupBy("words")
        .agg(*owner, F.sum("copies").alias("copies"))
        .withColumn("route", xxhash64("words"))
    )
    return (
        distinct.filter("route IS NOT NULL")
        .unionByName(single_windows)
        .withColumn("route", pmod("route", lit(buckets)))
        .groupBy("route")
        .applyInArrow(
            lambda rows: _unique_windows_in_bucket(window, rows), _WINDOW_RANGE_SCHEMA
        )
    )


def _super_kmers(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, chunk in text_chunks(batch["row"].field("text")):
            words, lists = Words(chunk), batch["runs"][rows]
            text, _ = enumerate_groups(pc.list_value_length(lists).to_numpy())
            runs = pa.RecordBatch.from_struct_array(lists.flatten())
            first = words.first[text] + runs["first"].to_numpy()
            phrases = words.phrases(
                first, first + runs["windows"].to_numpy() + window - 1
            )
            yield (
                runs.drop_columns("windows")
                .append_column("key", batch["key"][rows].take(text))
                .append_column("words", pa.array(phrases, pa.string()))
            )


def _unique_windows_in_bucket(window: int, strings: pa.Table) -> pa.Table:
    """Sort a bucket's windows as sequences of exact word numbers, and keep those seen once."""
    words = pc.split_pattern(strings["words"].combine_chunks(), " ")
    numbers = words.flatten().dictionary_encode().indices.to_numpy()
    sizes = pc.list_value_length(words).to_numpy()
    string, step = enumerate_groups(sizes - window + 1)
    windows = sliding_window_view(numbers, window)[offsets(sizes)[string] + step]
    windows = windows.view(f"S{window * numbers.itemsize}").ravel()
    order = np.argsort(windows)
    begins = run_starts(windows[order])
    alone = np.sort(order[begins[np.diff(begins, append=len(order)) == 1]])
    alone = alone[strings["copies"].to_numpy()[string[alone]] == 1]

    ranges = run_starts(string[alone], alone - np.arange(len(alone)))
    owner = string[alone[ranges]]
    step = step[alone[ranges]]
    return pa.table(
        {
            "key": strings["key"].take(owner),
            "first": (strings["first"].to_numpy()[owner] + step).astype(np.int32),
            "windows": np.diff(ranges, append=len(alone)).astype(np.int32),
        }
    )


def _remove_repeated_windows(
    window: int, texts: list[bytes], *verdicts: list
) -> Iterator[tuple]:
    """Each text without the words of its repeated windows, or null if it has none."""
    words = Words(texts)
    for number, (text, first, windows, suspect) in enumerate(zip(texts, *verdicts)):
        count = int(words.counts[number])
        spans = _covered_spans(window, count, first, windows, suspect) if first else []
        starts = words.starts[words.first[number] :]
        pieces, resume = [], 0
        for start, end in spans:
            pieces.append(text[resume : starts[start] - words.text_starts[number]])
            resume = (
                starts[end] - words.text_starts[number] if end < count else len(text)
            )
        kept = b"".join([*pieces, text[resume:]]) if spans else None
        yield kept, count, sum(end - start for start, end in spans), spans


def _covered_spans(window: int, count: int, *ranges: list) -> list[tuple[int, int]]:
    """The ranges of words that lie in a window which is suspect and was not found unique."""
    repeated = np.zeros(count, np.int8)
    for first, windows, suspect in zip(*ranges):
        repeated[first : first + windows] += 1 if suspect else -1
    starts = np.flatnonzero(repeated)
    stretches = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(part[0]), int(part[-1]) + window) for part in stretches if len(part)]
