from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billwright.llm import jaccard_join, queries
from billwright.llm.jaccard_join import group_near_duplicates
from billwright.llm.sketches import Similarity
from tests.llm.corpora import (
    by_id,
    collect_as_dicts,
    documents,
    lower_ascii,
    windows,
    with_clashing_columns,
    words_of,
)


def brute_force(texts, width, percent):
    """Map each document id to its shingle count and the minimum id in its connected component."""
    words = {doc_id: words_of(lower_ascii(text)) for doc_id, text in texts.items()}
    shingles = {
        n: set(windows(tokens, min(width, len(tokens) or 1)))
        for n, tokens in words.items()
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            merged = {labels[left_id], labels[right_id]}
            labels = {
                n: min(merged) if label in merged else label
                for n, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in texts}


def components(df):
    return {n: (row["n_shingles"], row["component_id"]) for n, row in by_id(df).items()}


def test_near_duplicates_query_matches_brute_force(spark, shop, texts):
    assert components(queries.near_duplicates(spark, shop.dir)) == brute_force(
        texts, 3, 90
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (3, 90), (1, 50)])
def test_groups_clusters_and_transitive_matches_near_threshold(
    spark, prose, width, percent
):
    texts = []
    for length in (1, 2, 4, 7, 12, 25, 60, 150, 400):
        base = prose.text(length)
        texts += [
            prose.edited(base, prose.random.randint(0, 2 + length // 25))
            for _ in range(8)
        ]
    cluster_base = prose.text(90)
    texts += [
        prose.edited(cluster_base, prose.random.randint(1, 6)) for _ in range(600)
    ]
    for _ in range(40):
        texts.append(prose.edited(texts[-1], 1))
    prose.random.shuffle(texts)

    grouped_df = group_near_duplicates(documents(spark, texts), width, percent / 100)

    assert components(grouped_df) == brute_force(dict(enumerate(texts)), width, percent)


def test_finds_all_matches_with_small_tasks_and_long_documents(
    spark, prose, small_tasks
):
    cluster_base = prose.text(40)
    long_text = prose.text(100_000)
    texts = [prose.edited(cluster_base, prose.random.randint(1, 3)) for _ in range(40)]
    texts += [long_text, prose.edited(long_text, 50), long_text[: len(long_text) // 2]]

    grouped_df = group_near_duplicates(documents(spark, texts), 3, 0.8)

    assert components(grouped_df) == brute_force(dict(enumerate(texts)), 3, 80)


def test_avoids_quadratic_reads_for_candidates_just_below_threshold(
    spark, prose, monkeypatch
):
    sets_read = spark.sparkContext.accumulator(0)

    class CountingSimilarity(Similarity):
        def spanning_links(self, sets, left, labels):
            sets_read.add(len(sets))
            return super().spanning_links(sets, left, labels)

    monkeypatch.setattr(jaccard_join, "Similarity", CountingSimilarity)
    lines = [prose.text(30) for _ in range(8)]
    line_samples = [
        prose.random.sample(lines, prose.random.randint(2, 8)) for _ in range(1500)
    ]
    texts = [
        "\n".join(prose.edited(line, 2) for line in sample) for sample in line_samples
    ]

    grouped_df = group_near_duplicates(documents(spark, texts), 5, 0.8)

    assert components(grouped_df) == brute_force(dict(enumerate(texts)), 5, 80)
    assert sets_read.value < 20 * len(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.8, 0.9, 1]),
    st.integers(0),
)
def test_sets_at_threshold_share_block_after_prefix_filtering(
    overlap, split, threshold, seed
):
    similarity = Similarity(threshold)
    num_differing = int(overlap / Fraction(str(threshold))) - overlap
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, overlap + num_differing, np.uint64
    )
    num_left_only = int(split * num_differing)
    sets = [np.sort(hashes[: num_left_only + overlap]), np.sort(hashes[num_left_only:])]

    left_prefix, right_prefix = (
        {
            token
            for tokens, suffix_length in similarity.blocks(shingles)
            for token in np.sort(tokens)[: len(tokens) - suffix_length]
        }
        for shingles in sets
    )

    assert left_prefix & right_prefix
    assert list(similarity.spanning_links(sets, 1, np.arange(2))) == [(0, 1)]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (9, "One Two"),
        (8, "one\ttwo"),
        (7, "one"),
    ]
    rows += [
        (None, "ONE"),
        (None, "alone"),
        (5, "a b c"),
        (5, "a b c"),
        (5, "É"),
        (6, "é", None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "component_id")

    result = collect_as_dicts(group_near_duplicates(docs_df))

    canonical = [
        (r["doc_id"], r["n_shingles"], r["component_size"])
        for r in result
        if r["is_first"]
    ]
    assert Counter(canonical) == Counter(
        [(1, 0, 1), (2, 0, 1), (3, 0, 1), (4, 0, 1), (8, 1, 2), (7, 1, 2), (None, 1, 1)]
        + [(5, 1, 2), (5, 1, 1), (6, 1, 1)]
    )
    duplicates = {(r["doc_id"], r["component_id"]) for r in result if not r["is_first"]}
    assert duplicates == {(9, 8), (None, 7), (5, 5)}


def test_handles_empty_corpus(spark):
    assert collect_as_dicts(group_near_duplicates(documents(spark, []))) == []
