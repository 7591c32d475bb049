"""Document quality scoring with a subword model trained on labelled documents."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from billwright.llm.rows import (
    field,
    with_row_key,
    keyed_texts,
    pack_rows,
    map_texts,
    unpack_rows,
)
from billwright.llm.subword_model import SubwordModel, TrainingConfig


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_example_bytes: int = 32_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier to predict `labels` (`doc_id`, `quality`) from document text alone.

    The model is fitted on the driver, on a seeded sample of untruncated labelled texts limited to
    `max_examples` rows and `max_example_bytes` in total. Labels other than 0 or 1, and labels with
    no matching document, are ignored. Examples are deduplicated by text and label.
    """
    docs = with_row_key(docs)
    text = field("text").cast("string")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    sample_hash = xxhash64(lit(training.seed), text).alias("draw")
    size_bytes = coalesce(octet_length(text), lit(0)).alias("size")
    candidates = (
        docs.select("key", field("doc_id").alias("doc_id"), sample_hash, size_bytes)
        .filter(col("size") <= max_example_bytes)
        .join(valid_labels, "doc_id")
        .groupBy("draw", "quality", "size")
        .agg(F.min("key").alias("key"))
        .orderBy("draw", "quality")
        .take(max_examples)
    )
    cumulative_bytes = accumulate(row.size for row in candidates)
    sample = [
        row
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_example_bytes
    ]
    keys_sql = ",".join(f"{row.key}L" for row in sample) or "NULL"
    sample_table = keyed_texts(docs).filter(f"key IN ({keys_sql})").toArrow()
    texts_by_key = {
        row["key"]: (row["text"] or "").encode() for row in sample_table.to_pylist()
    }
    examples = [texts_by_key[row.key] for row in sample]
    return SubwordModel.fit(examples, [int(row.quality) for row in sample], training)


def score_quality(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Add each document's `score` (the probability of label 1) and `predicted` label.

    The prediction is 1 if the score is at least `threshold`. Null text is scored as empty, and
    identical texts get identical scores. Tasks receive one weight per hash bucket of the model,
    regardless of corpus size.

    Texts are not truncated. Rows with null or duplicate ids are processed normally. Other columns
    are preserved unless an output column has the same name. Empty input gives empty output.
    """
    scorer = model.folded()

    def score_texts(texts: list[bytes]) -> list[float]:
        return scorer.scores(texts).tolist()

    scored = pack_rows(docs).withColumn(
        "score", map_texts(score_texts, "double", field("text"))
    )
    score = col("score")
    return unpack_rows(scored, score=score, predicted=(score >= threshold).cast("int"))
