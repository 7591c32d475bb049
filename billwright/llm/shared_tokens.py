"""Find duplicate tokens in a corpus where most tokens are unique.

A token is a 64-bit hash derived from a document. There is roughly one for every few words, so
tokens are shuffled as packed arrays rather than individual rows.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billwright.llm.rows import GROUPS_PER_PARTITION
from billwright.llm.words import (
    is_repeated,
    run_starts,
    splitmix64_finalize,
    text_chunks,
)
from billwright.session import shuffle_partitions

# Maps a chunk of texts to three parallel arrays: tokens, text indices and integer payloads (`note`).
Tokenizer = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]

_TOKENS_IN_MEMORY = 500_000
_ENTRY_DTYPE = np.dtype(
    [("token", "<i8"), ("key", "<i8"), ("note", "<i8"), ("repeated", "?")]
)


def shared_tokens(
    texts: DataFrame, tokenize: Tokenizer, expected_tokens: float
) -> DataFrame:
    """Return the `token`, document `key` and `note` for every occurrence of a duplicate token.

    Tokens are hash-partitioned into buckets. When a task has already seen a token repeat, it sends
    one representative to the token's bucket and salts the rest across all buckets. This avoids skew
    even if a token appears in a third of the documents. `expected_tokens` only affects the number
    of buckets.
    """
    n_buckets = max(
        GROUPS_PER_PARTITION * shuffle_partitions(texts.sparkSession),
        math.ceil(expected_tokens / _TOKENS_IN_MEMORY),
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            keys = batch["key"].to_numpy()
            for row_slice, chunk in text_chunks(batch["text"]):
                tokens, text_idx, payloads = tokenize(chunk)
                entries = np.zeros(len(tokens), _ENTRY_DTYPE)
                entries["token"] = tokens.view(np.int64)
                entries["key"], entries["note"] = keys[row_slice][text_idx], payloads
                buffer.append(entries)
                n_buffered += len(entries)
                if n_buffered >= _TOKENS_IN_MEMORY:
                    yield _parcels(np.concatenate(buffer), n_buckets)
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield _parcels(np.concatenate(buffer), n_buckets)

    serialized = texts.mapInArrow(tokenize_partition, "bucket bigint, entries binary")
    return serialized.groupBy("bucket").applyInArrow(
        _filter_shared_tokens, "token bigint, key bigint, note bigint"
    )


def _parcels(entries: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Serialize entries into one row per bucket, split into byte planes for better compression."""
    entries = entries.take(np.argsort(entries["token"]))
    first_occurrences = run_starts(entries["token"])
    token_counts = np.diff(first_occurrences, append=len(entries))
    entries["repeated"] = np.repeat(token_counts > 1, token_counts)
    salt = np.arange(len(entries))
    salt[first_occurrences] = 0
    bucket_ids = (
        splitmix64_finalize((entries["token"] + salt).view(np.uint64)) % n_buckets
    ).view(np.int64)
    order = np.argsort(bucket_ids)
    starts = run_starts(bucket_ids[order])
    byte_matrix = entries.take(order).view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize)
    byte_planes = [part.T.tobytes() for part in np.split(byte_matrix, starts[1:])]
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "entries": byte_planes}
    )


def _filter_shared_tokens(parcels: pa.Table) -> pa.Table:
    byte_planes = [
        np.frombuffer(blob, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
        for blob in parcels["entries"].to_pylist()
    ]
    entries = np.frombuffer(np.hstack(byte_planes).T.tobytes(), _ENTRY_DTYPE)
    shared = entries[entries["repeated"] | is_repeated(entries["token"])]
    return pa.table({name: shared[name].copy() for name in ("token", "key", "note")})
