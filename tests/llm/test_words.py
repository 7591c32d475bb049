import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from billwright.llm.rows import with_row_key, with_last_marked_position
from billwright.llm.words import PRESERVE_CASE, LOWER_CASE, NO_PUNCTUATION, Words
from tests.llm.corpora import documents, lower_ascii, words_of

REFERENCE_TOKENIZERS = {
    PRESERVE_CASE: words_of,
    LOWER_CASE: lambda text: words_of(lower_ascii(text)),
    NO_PUNCTUATION: lambda text: re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)
    ),
}
TEXT_FRAGMENTS = [*"aA9_-É\x00\x1c\x85\xa0😀 \t\n\v\f\r", "aaaaaaaa", "bbbbbbbb"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.sampled_from(list(REFERENCE_TOKENIZERS)))
def test_tokens_match_reference_and_hashes_match_only_for_equal_tokens(texts, rule):
    expected = [REFERENCE_TOKENIZERS[rule](text) for text in texts]
    all_tokens = [token.encode() for tokens in expected for token in tokens]

    tokenized = Words([text.encode() for text in texts], rule)

    indices = np.arange(len(all_tokens))
    hashes = tokenized.hashes().tolist()
    assert tokenized.counts.tolist() == [len(tokens) for tokens in expected]
    assert tokenized.phrases(indices, indices + 1) == all_tokens
    assert len(set(hashes)) == len(set(all_tokens)) == len(set(zip(hashes, all_tokens)))


def test_assigns_row_keys_in_id_order_with_duplicate_and_null_ids(spark):
    docs = documents(spark, [(7, "a"), (None, "b"), (7, "a"), (-3, "c")])

    rows = sorted(with_row_key(docs).select("key", "row.doc_id").collect())

    assert rows == [(1, -3), (2, 7), (3, 7), (4, None)]


def test_forward_fills_last_marked_position_across_unmarked_ranges(spark):
    marked_positions = [5, 6, 400, 999]
    df = spark.range(1, 1001).filter("id NOT BETWEEN 100 AND 300")

    filled = with_last_marked_position(
        df, "id", 1000, col("id").isin(marked_positions), "last"
    ).collect()

    assert len(filled) == 799
    assert all(
        last == max((m for m in marked_positions if m <= n), default=None)
        for n, last in filled
    )
