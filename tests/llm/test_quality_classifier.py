import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from billwright.llm import queries
from billwright.llm.quality_classifier import score_quality, train_quality_model
from billwright.llm.subword_model import SubwordModel, TrainingConfig
from tests.llm.corpora import (
    TextGenerator,
    by_id,
    collect_as_dicts,
    documents,
    with_clashing_columns,
)

FAST_TRAINING = TrainingConfig(hash_bits=14, min_steps=600)


def make_labels_df(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id bigint, quality int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels_without_leakage(spark, shop, texts, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in shop.rows("labels")}
    held_out = {
        n: label for n, label in labels.items() if is_held_out(n) and label is not None
    }
    flipped = labels | {n: 1 - label for n, label in held_out.items()}
    flipped = pa.table({"doc_id": list(flipped), "quality": list(flipped.values())})
    pq.write_table(flipped, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{shop.dir}/documents.parquet")

    scored = by_id(queries.quality_scores(spark, shop.dir))

    assert scored.keys() == texts.keys()
    for doc_id, row in scored.items():
        assert 0 <= row["score"] <= 1
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(doc_id),
            row["score"] >= 0.3,
        )
    for true_label in (0, 1):
        is_correct = [
            scored[n]["predicted"] == true_label
            for n in held_out
            if held_out[n] == true_label
        ]
        assert np.mean(is_correct) >= 0.85
    assert by_id(queries.quality_scores(spark, str(tmp_path))) == scored


def test_model_generalizes_to_unseen_words_and_weight_folding_preserves_scores():
    def make_examples(generator):
        # Negative examples are synthetic spam with a suffix on every word.
        texts = [
            " ".join(w + suffix for w in generator.words(30))
            for suffix in ("xxx", "") * 30
        ]
        return [text.encode() for text in texts]

    model = SubwordModel.fit(
        make_examples(TextGenerator(1)), [0, 1] * 30, FAST_TRAINING
    )

    unseen = make_examples(TextGenerator(2))
    assert model.scores(unseen).round().tolist() == [0, 1] * 30
    assert model.folded().scores(unseen) == pytest.approx(
        model.scores(unseen), abs=1e-5
    )
    assert [model.scores([text])[0] for text in unseen] == pytest.approx(
        model.scores(unseen)
    )


def test_training_sample_respects_limits_without_truncating_texts(
    spark, prose, monkeypatch
):
    texts = [prose.text(20) for _ in range(50)]
    docs = documents(spark, texts)
    labels = make_labels_df(spark, [(n, n % 2) for n in range(99)])
    monkeypatch.setattr(SubwordModel, "fit", lambda examples, *_: examples)

    count_limited = train_quality_model(docs, labels, max_examples=7)
    byte_limited = train_quality_model(docs, labels, max_example_bytes=1000)

    assert len(count_limited) == 7
    assert 500 < sum(map(len, byte_limited)) <= 1000
    assert {example.decode() for example in count_limited + byte_limited} <= set(texts)


def test_handles_edge_case_rows(spark, prose):
    clean_text, spam_text = prose.text(40), "$$$ ### " * 20
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, spam_text),
        (3, None, None, None),
        (4, ""),
        (None, clean_text),
    ]
    rows += [(5, f"{clean_text} {spam_text * 10_000}")]
    docs = with_clashing_columns(documents(spark, rows), "score")
    invalid_labels = [(4, None), (None, 0), (5, 7), (6, 1)]
    labels = make_labels_df(spark, [(1, 1), (1, 1), (2, 0), (3, 0), *invalid_labels])

    scored = collect_as_dicts(
        score_quality(docs, train_quality_model(docs, labels, training=FAST_TRAINING))
    )

    scores = {row["doc_id"]: row["score"] for row in scored}
    assert len(scored) == len(rows)
    assert {row["doc_id"] for row in scored if row["predicted"]} == {1, None}
    assert (scores[1], scores[3]) == (scores[None], scores[4])


def test_handles_empty_input_and_empty_training_set(spark):
    model = train_quality_model(
        documents(spark, []), make_labels_df(spark, []), training=FAST_TRAINING
    )

    assert collect_as_dicts(score_quality(documents(spark, []), model)) == []
    assert (
        by_id(score_quality(documents(spark, ["any text"]), model))[0]["score"] == 0.5
    )
