import hashlib
from collections import Counter

import pytest

from billwright.llm import queries
from billwright.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    TextGenerator,
    by_id,
    collect_as_dicts,
    documents,
    positions_to_spans,
    windows,
    with_clashing_columns,
    words_of,
)


def brute_force(texts, width):
    """Yield the expected remaining words and removed spans for each text."""
    texts = [words_of(text) for text in texts]
    window_counts = Counter(
        window for words in texts for window in windows(words, width)
    )
    for words in texts:
        starts = [
            n
            for n, window in enumerate(windows(words, width))
            if window_counts[window] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        yield [
            word for n, word in enumerate(words) if n not in removed_indices
        ], positions_to_spans(removed_indices)


def assert_matches_brute_force(spark, texts, width):
    deduped = by_id(remove_repeated_passages(documents(spark, texts), width))
    for doc_id, (kept_words, spans) in enumerate(brute_force(texts, width)):
        row = deduped[doc_id]
        assert words_of(row["text"]) == kept_words
        assert [(span["start"], span["end"]) for span in row["removed_spans"]] == spans
        assert row["n_words"] - row["n_removed"] == len(kept_words)


def test_substring_dedup_matches_brute_force(spark, shop, texts):
    result = by_id(queries.substring_dedup(spark, shop.dir))

    assert result.keys() == texts.keys()
    for doc_id, (kept_words, _) in zip(texts, brute_force(texts.values(), 35)):
        assert (
            result[doc_id]["kept_sha256"]
            == hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        )
        assert result[doc_id]["n_words"] == len(words_of(texts[doc_id]))
        assert result[doc_id]["n_removed"] == result[doc_id]["n_words"] - len(
            kept_words
        )


@pytest.mark.parametrize("width", [1, 8])
def test_random_small_vocabulary_texts_match_brute_force(spark, small_tasks, width):
    generator = TextGenerator(vocabulary=3)
    texts = [generator.text(generator.random.randint(0, 40)) for _ in range(150)] + [
        "only once"
    ]

    assert_matches_brute_force(spark, texts, width)


def test_handles_frequent_passages_periodic_text_and_long_document(
    spark, prose, small_tasks
):
    passage = prose.text(60)
    phrase = prose.text(34)
    block = prose.text(35)
    texts = [
        *(f"{prose.text(20)} {passage}\n{prose.text(20)}" for _ in range(40)),
        *(f"{n} {phrase} {n} {prose.text(30)}" for n in range(40)),
        "ha " * 35,
        "ho " * 36,
        "tick tock " * 18,
        "ding dong " * 19,
        f"{block} {prose.text(120_000)} {block.replace(' ', chr(9) + ' ')}",
    ]

    assert_matches_brute_force(spark, texts, 35)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b c"), (4, "a b c"), (4, "x  y\tz")]
    rows += [
        (None, "Keep\n\nthis: p q r\nand  that "),
        (5, "p q r", None, None),
        (6, "P q r"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "N_Words")

    deduped = collect_as_dicts(remove_repeated_passages(docs, window=3))

    assert Counter(
        (r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in deduped
    ) == {
        (1, None, 0, 0): 1,
        (2, "", 0, 0): 1,
        (3, " \n", 0, 0): 1,
        (4, "", 3, 3): 2,
        (4, "x  y\tz", 3, 0): 1,
        (None, "Keep\n\nthis: and  that ", 7, 3): 1,
        (5, "", 3, 3): 1,
        (6, "P q r", 3, 0): 1,
    }


def test_handles_empty_input(spark):
    assert collect_as_dicts(remove_repeated_passages(documents(spark, []))) == []
