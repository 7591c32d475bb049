import hashlib
import re
from collections import Counter, defaultdict

from billwright.llm import queries
from billwright.llm.decontamination import MatchRule, mark_contamination
from tests.llm.corpora import (
    TextGenerator,
    by_id,
    collect_as_dicts,
    documents,
    lower_ascii,
    positions_to_spans,
    windows,
    with_clashing_columns,
)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(texts, items, width):
    """Yield the word count, matched positions and matching benchmark item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for item_ngram in windows(words, min(width, len(words) or 1)):
            item_ids_by_ngram[item_ngram].add(item_id)
    for words in map(plain_words, texts):
        hits, item_ids = set(), set()
        for length in {len(item_ngram) for item_ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hits.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        yield len(words), hits, item_ids


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def spans(row):
    return [(span["start"], span["end"]) for span in row["hit_spans"]]


def test_contamination_query_matches_brute_force(spark, shop, texts):
    items = [(row["item_id"], row["text"]) for row in shop.rows("benchmark")]

    result = by_id(queries.contamination(spark, shop.dir).drop("hit_spans"))

    assert any(row["contaminated"] for row in result.values())
    for doc_id, (n_words, hits, item_ids) in zip(
        texts, brute_force(texts.values(), items, 13)
    ):
        joined_ids = ",".join(sorted(map(str, item_ids)))
        assert result[doc_id] == {
            "doc_id": doc_id,
            "n_words": n_words,
            "n_hit": len(hits),
            "n_items": len(item_ids),
            "items_sha256": hashlib.sha256(joined_ids.encode()).hexdigest(),
            "contaminated": len(hits) > 0 and 20 * len(hits) >= n_words,
        }


def test_finds_short_items_and_chance_matches_with_small_vocabulary(spark):
    generator = TextGenerator(vocabulary=3)
    items = [
        (n, generator.text(length)) for n, length in enumerate([4, 5, 6, 7, 9, 12, 12])
    ]
    items += [(7, "rare"), (8, "Rare, PAIR!")]
    texts = [generator.text(generator.random.randint(0, 60)) for _ in range(80)] + [
        "a rare-pair",
        "rarer",
    ]
    rule = MatchRule(window=7, shingle_words=3)

    result = by_id(
        mark_contamination(
            documents(spark, texts), make_benchmark_df(spark, items), rule
        )
    )

    for doc_id, (_, hits, item_ids) in enumerate(brute_force(texts, items, 7)):
        assert spans(result[doc_id]) == positions_to_spans(hits)
        assert result[doc_id]["item_ids"] == sorted(item_ids)


def test_partial_containment_matches_brute_force_sliding_window(spark, prose):
    items = [prose.text(length) for length in (10, 20, 40)]
    texts = [
        f"{prose.text(n % 4 * 3)} {prose.edited(items[n % 3], n % 7)} {prose.text(n % 5 * 2)}"
        for n in range(90)
    ]
    rule = MatchRule(window=None, shingle_words=2, min_containment=0.8, verbatim=False)

    marked_df = mark_contamination(
        documents(spark, texts), make_benchmark_df(spark, enumerate(items)), rule
    )

    result = by_id(marked_df)
    assert {row["contaminated"] for row in result.values()} == {True, False}
    for doc_id, words in enumerate(map(plain_words, texts)):
        hits = set()
        for item_words in map(plain_words, items):
            item_shingles = set(windows(item_words, 2))
            for start, window in enumerate(
                windows(words, min(len(item_words), len(words)))
            ):
                if 10 * len(item_shingles & set(windows(window, 2))) >= 8 * len(
                    item_shingles
                ):
                    hits.update(range(start, start + len(window)))
        assert spans(result[doc_id]) == positions_to_spans(hits)


def test_edge_case_rows_and_contamination_threshold(spark, prose):
    item = prose.text(13)
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, item.replace(" ", "; "), None, None),
    ]
    rows += [(n, f"{prose.text(n - 13)} {item}") for n in (260, 261, 150_000)]
    items = [(10, item), (10, item), (2, item), (None, item), (4, None), (5, "?!")]
    docs_df = with_clashing_columns(documents(spark, rows), "n_hit", "probe")

    result = collect_as_dicts(
        mark_contamination(
            docs_df, with_clashing_columns(make_benchmark_df(spark, items))
        )
    )

    actual = [
        (r["doc_id"], r["n_hit"], r["contaminated"], *r["item_ids"]) for r in result
    ]
    assert Counter(actual) == {
        (1, 0, False): 1,
        (2, 0, False): 1,
        (3, 13, True, 2, 10): 2,
        (None, 13, True, 2, 10): 1,
        (260, 13, True, 2, 10): 1,
        (261, 13, False, 2, 10): 1,
        (150_000, 13, False, 2, 10): 1,
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_as_dicts(
            mark_contamination(
                documents(spark, []), make_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )
    (row,) = collect_as_dicts(
        mark_contamination(documents(spark, ["a b"]), make_benchmark_df(spark, []))
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (2, 0, [])
