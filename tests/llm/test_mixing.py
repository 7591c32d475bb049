from collections import Counter, defaultdict
from itertools import cycle

import pytest

from billwright.llm import queries
from billwright.llm.mixing import cycled_weights, plan_mix, repeat_documents
from tests.llm.corpora import (
    by_id,
    collect_as_dicts,
    documents,
    with_clashing_columns,
    words_of,
)


def reshared_targets(sizes, weights, budget=1.5, max_epochs=2):
    """Allocate the budget by weight, redistributing any excess to sources below their epoch cap."""
    targets, excess = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    while excess > 1e-9 and (
        below_cap := [s for s in sizes if targets[s] < max_epochs * sizes[s]]
    ):
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(weights[s] for s in below_cap)
            )
        excess = sum(max(targets[s] - max_epochs * sizes[s], 0) for s in sizes)
        targets = {s: min(targets[s], max_epochs * sizes[s]) for s in sizes}
    return targets


def make_weights_df(spark, *pairs):
    return spark.createDataFrame(pairs, "source string, weight double")


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def test_source_mix_matches_redistributed_targets_to_nearest_word(spark, shop, texts):
    plan = by_id(queries.source_mix(spark, shop.dir))

    assert plan.keys() == texts.keys()
    assert all(
        plan[doc_id]["size"] == len(words_of(text)) for doc_id, text in texts.items()
    )
    rows_by_source = group_by_source(plan.values())
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reshared_targets(sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))))
    for source, rows in rows_by_source.items():
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert rows[0]["target"] == pytest.approx(targets[source])
        assert sum(row["taken"] for row in rows) == pytest.approx(
            targets[source], abs=0.501
        )
        assert all(0 <= row["taken"] <= 2 * row["size"] for row in rows)


def test_redistributes_excess_and_approximates_targets_with_whole_documents(
    spark, prose
):
    counts = {"tiny": 10, "small": 150, "large": 900}
    doc_sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, prose.text(n % 19 + 1), "en", source)
        for n, source in enumerate(doc_sources)
    ]
    weights = {"tiny": 8.0, "small": 1.0, "large": 1.0}
    docs = documents(spark, rows)
    weights_df = make_weights_df(spark, *weights.items())

    plan = by_id(plan_mix(docs, weights_df))

    rows_by_source = group_by_source(plan.values())
    targets = reshared_targets(
        {s: rows[0]["source_size"] for s, rows in rows_by_source.items()}, weights
    )
    for source, source_rows in rows_by_source.items():
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            targets[source], abs=10
        )
    epochs = {
        s: {row["taken"] / row["size"] for row in source_rows}
        for s, source_rows in rows_by_source.items()
    }
    assert epochs == {"tiny": {2}, "small": {2}, "large": {1, 2}}
    assert by_id(plan_mix(docs.repartition(5, "text"), weights_df)) == plan
    assert by_id(plan_mix(docs, weights_df, seed=1)) != plan


def test_truncates_last_epoch_of_long_document_to_planned_word_count(spark, prose):
    text = prose.text(200_000).replace(" ", " \n", 3)
    docs = documents(spark, [text])

    plan = plan_mix(
        docs, make_weights_df(spark, ("web", 1.0)), budget=1.25, cut_last=True
    )

    mix = by_id(repeat_documents(plan), "epoch")
    assert mix[1]["text"] == text
    assert (
        text.startswith(mix[2]["text"])
        and words_of(mix[2]["text"]) == words_of(text)[:50_000]
    )


def test_handles_edge_case_rows_and_budget_exceeding_all_caps(spark):
    rows = [(1, None, "en", "empty"), (2, "a b", None, None), (2, "a b", None, None)]
    rows += [
        (None, "c", "en", "web"),
        (3, "", "en", "web"),
        (4, "d e f", "en", "unlisted"),
    ]
    weights_df = make_weights_df(
        spark, (None, 1.0), ("web", 1.0), ("web", None), ("empty", 5.0)
    )
    docs = with_clashing_columns(documents(spark, rows), "taken", "epoch")

    plan = plan_mix(docs, weights_df, budget=100, max_epochs=3)

    assert Counter(
        (r["doc_id"], r["size"], r["target"], r["taken"])
        for r in collect_as_dicts(plan)
    ) == {
        (1, 0, 0, 0): 1,
        (2, 2, 12, 6): 2,
        (None, 1, 3, 3): 1,
        (3, 0, 3, 0): 1,
        (4, 3, 0, 0): 1,
    }
    assert Counter(row["text"] for row in collect_as_dicts(repeat_documents(plan))) == {
        "a b": 6,
        "c": 3,
    }


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "￮", "😀", None]
    docs = documents(
        spark, [(n, "x", "en", source) for n, source in enumerate(sources[::-1] * 2)]
    )

    assert dict(cycled_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(sources, [3, 1, 2, 3, 1])
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])

    assert (
        collect_as_dicts(repeat_documents(plan_mix(docs, cycled_weights(docs, [1]))))
        == []
    )
