"""Source mixing to target weights, using capped water-filling and seeded sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from billwright.llm.rows import field, with_row_key, pack_rows, unpack_rows, word_count
from billwright.llm.words import WHITE_SPACE
from billwright.operators.numbering import assign_ids
from billwright.sources.scratch import materialize


def cycled_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in source order, nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    indexed_sources, _ = assign_ids(sources, ["unnamed", "source"], "place", -1)
    weights = array(*(lit(float(weight)) for weight in pattern))
    weight_index = (col("place") % len(pattern)).cast("int")
    return indexed_sources.select("source", weights[weight_index].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
    cut_last: bool = False,
) -> DataFrame:
    """Compute how many words to sample per document for a mix of `budget` times the corpus size.

    The budget is allocated by `weights` (`source`, `weight`). Each source is capped at `max_epochs`
    times its size, and the excess is redistributed among the others. Null is treated as a regular
    source. A source without a positive weight contributes nothing; if it has several weights, the
    largest is used.

    A source meets its target with full epochs followed by one partial epoch, whose sampling order
    depends only on the seed and document ids. The last document is included in full or skipped,
    whichever is closer to the target; with `cut_last` it is truncated to meet the target exactly.

    Adds the document's `size` in words, its source's `source_size` and `target`, and `taken`, the
    number of sampled words including repeats. A null or wordless text contributes nothing.

    Input texts are read in full. Rows with null or duplicate ids are processed normally. Other
    columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and the epoch limit must be positive"
        )
    docs = with_row_key(docs).withColumns(
        {
            "origin": struct(field("source").alias("source")),
            "draw": xxhash64(lit(seed), "key"),
            "size": word_count(field("text")),
        }
    )
    doc_sizes = materialize(docs.select("origin", "draw", "size"))
    weights = (
        weights.groupBy(struct("source")).agg(F.max("weight")).toDF("origin", "weight")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    quota = "bigint(round(target))"
    sources = sources.withColumn(
        "target", _targets(sources, budget, max_epochs)
    ).selectExpr(
        "*",
        f"{quota} div greatest(source_size, 1) AS epochs",
        f"{quota} % greatest(source_size, 1) AS rest",
    )
    sources = materialize(
        sources.join(_partial_epoch_cutoffs(doc_sizes, sources), "origin", "left")
    )

    size = col("size")
    remaining_words = col("last_words")
    last_doc_words = (
        remaining_words
        if cut_last
        else when(2 * remaining_words >= size, size).otherwise(0)
    )
    partial_epoch_words = when(expr("draw < last_draw"), size).when(
        expr("draw = last_draw"), last_doc_words
    )
    return unpack_rows(
        docs.join(sources, "origin"),
        size=size,
        source_size=col("source_size"),
        target=col("target"),
        taken=col("epochs") * size + partial_epoch_words.otherwise(0),
    )


def repeat_documents(plan: DataFrame) -> DataFrame:
    """Expand a mix plan into one row per sampled document and `epoch`, numbered from 1."""
    size = field("size")
    sampled_words = field("taken")
    epoch = col("epoch")
    epochs = sequence(lit(1), ceil(sampled_words / size).cast("int"))
    remaining_words = sampled_words - (epoch - 1) * size
    word_pattern = f"\\G[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++"
    prefix_words = F.slice(
        regexp_extract_all(field("text"), lit(word_pattern), 0),
        1,
        remaining_words.cast("int"),
    )
    return unpack_rows(
        pack_rows(plan).filter(sampled_words > 0).withColumn("epoch", explode(epochs)),
        text=when(remaining_words >= size, field("text")).otherwise(
            array_join(prefix_words, "")
        ),
        epoch=epoch,
    )


def _targets(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute targets by raising words per unit weight until uncapped sources absorb the excess."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = level * weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(cap, level * weight)
        level = next_level


def _partial_epoch_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each partial epoch's last document (`last_draw`) and its word quota (`last_words`).

    Sizes are first aggregated by hash range, and only the range containing the cutoff is sorted.
    Neither window spans more than about the square root of the number of documents.
    """
    range_bits = math.ceil(math.log2(doc_sizes.count() + 2) / 2)
    doc_sizes = doc_sizes.withColumn("range", shiftright("draw", 64 - range_bits))

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        preceding_words = F.sum("size").over(
            Window.partitionBy("origin").orderBy(order_col)
        ) - col("size")
        df = df.withColumn("rest", col("rest") - preceding_words)
        return df.filter("rest BETWEEN 1 AND size").select("origin", order_col, "rest")

    range_sizes = doc_sizes.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    cutoff_ranges = materialize(
        find_cutoff(range_sizes.join(sources, "origin"), "range")
    )
    cutoffs = find_cutoff(doc_sizes.join(cutoff_ranges, ["origin", "range"]), "draw")
    return cutoffs.toDF("origin", "last_draw", "last_words")
